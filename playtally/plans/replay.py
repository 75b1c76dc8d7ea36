"""Jobs that replay the cleaned history as live records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.deployment import Deployment
from playtally.operators import replay
from playtally.operators.cleaning import get_complete_listings
from playtally.schemas import SALE_RECORD_SCHEMA
from playtally.sources.csv_files import read_feed_stream, write_feed_files
from playtally.sources.tables import read_table
from playtally.storage.folders import resolve_job_folder
from playtally.streaming.job import append_to_folder

BACKFILL_START = datetime(2025, 5, 1)


def replay_sample(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = range(42, 54)
) -> DataFrame:
    """Draw a deterministic sample of ten cleaned listings for each seed."""
    listings = get_complete_listings(read_table(spark, data_dir, "game_history"))
    return replay.draw_samples(listings, seeds)


def replay_chunks(
    spark: SparkSession, data_dir: str, start: datetime = BACKFILL_START
) -> DataFrame:
    """Split the cleaned history into ten-row chunks with timestamps five seconds apart."""
    listings = get_complete_listings(read_table(spark, data_dir, "game_history"))
    return replay.split_into_chunks(listings, start)


def replay_shuffled_chunks(
    spark: SparkSession, data_dir: str, start: datetime = BACKFILL_START, seed: int = 42
) -> DataFrame:
    """Randomly split the cleaned history into timestamped ten-row chunks, without replacement.

    Rank order would put the best sellers first; random order makes any range an unbiased sample.
    """
    listings = get_complete_listings(read_table(spark, data_dir, "game_history"))
    return replay.split_into_chunks(listings, start, seed=seed)


def replay_publish_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    time: datetime | None = BACKFILL_START,
) -> DataFrame:
    """Write the cleaned history as feed files and return the records streamed back from them.

    Files are written to ``output/inbox``. With ``time=None``, records get the current timestamp.
    """
    folder = resolve_job_folder(spark, output)
    inbox = (folder / "inbox").uri
    listings = get_complete_listings(read_table(spark, data_dir, "game_history"))
    write_feed_files(replay.with_transaction_time(listings, time), inbox)
    return append_to_folder(
        read_feed_stream(spark, inbox).select(SALE_RECORD_SCHEMA.names), folder
    ).catch_up()


def replay_backfill_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = BACKFILL_START,
    seed: int = 42,
) -> DataFrame:
    """Backfill a new deployment's predictions table from the history and return its live report.

    The history follows the same path as live sales: CSV files land in ``output/inbox`` and are
    processed by the scoring stream. Producers can write their own files there afterwards.
    """
    folder = resolve_job_folder(spark, output)
    deployment = Deployment.under(folder)
    inbox = (folder / "inbox").uri
    deployment.train(read_table(spark, data_dir, "game_history"))
    write_feed_files(replay_shuffled_chunks(spark, data_dir, start, seed), inbox)
    deployment.score(read_feed_stream(spark, inbox)).catch_up()
    return deployment.report()
