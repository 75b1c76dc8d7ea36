"""Jobs that load, validate, clean and update the historical listings."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.cleaning import get_complete_listings, get_rejected_listings
from playtally.operators.csv_quality import profile_columns
from playtally.operators.reconcile import upsert_feed, find_duplicate_listings
from playtally.sources.csv_files import parse_export_lines
from playtally.sources.tables import read_table
from playtally.storage.folders import resolve_job_folder
from playtally.storage.tables import publish


def history_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw export into a typed table, keeping incomplete and duplicate rows."""
    listings = parse_export_lines(read_table(spark, data_dir, "history_csv"))
    return publish(listings, resolve_job_folder(spark, output))


def history_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column and count its non-numeric values."""
    return profile_columns(read_table(spark, data_dir, "history_csv"))


def history_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the complete, typed listings used for training and replay."""
    listings = get_complete_listings(read_table(spark, data_dir, "game_history"))
    return publish(listings, resolve_job_folder(spark, output))


def history_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine listings excluded from training, recording which columns have missing values."""
    rejected_listings = get_rejected_listings(
        read_table(spark, data_dir, "game_history")
    )
    return publish(rejected_listings, resolve_job_folder(spark, output))


def history_repeated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings in the export and the amount they add to total sales."""
    return find_duplicate_listings(read_table(spark, data_dir, "game_history"))


def history_merge_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest feed records into the history and return each row with its ``action``.

    The written table omits ``action``, so merging the same feed again is idempotent.
    """
    listings = read_table(spark, data_dir, "game_history")
    merged = upsert_feed(listings, read_table(spark, data_dir, "sale_feed"))
    publish(merged.drop("action"), resolve_job_folder(spark, output))
    return merged
