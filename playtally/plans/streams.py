"""Jobs that read the feed or the predictions as a stream.

The scoring jobs take ``model``, the location of a saved model. If it is omitted, they first train
a model on the history in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.deployment import Deployment
from playtally.model.categories import CategoryIndex
from playtally.operators.cleaning import get_complete_listings
from playtally.plans.modelling import resolve_model_location
from playtally.sources.csv_files import parse_feed_files
from playtally.sources.tables import read_table, stream_table
from playtally.storage.catalog import CatalogTable
from playtally.storage.folders import resolve_job_folder
from playtally.streaming import records, scoring, totals, views
from playtally.streaming.job import append_to_folder


def train_stream_report_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model, score the feed into a table and return the table's live view."""
    listings = read_table(spark, data_dir, "game_history")
    feed = stream_table(spark, data_dir, "sale_feed")
    return Deployment.under(resolve_job_folder(spark, output)).run(listings, feed)


def stream_score_to_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score records from the incoming CSV files and append them to the predictions table."""
    folder = resolve_job_folder(spark, output)
    feed = parse_feed_files(stream_table(spark, data_dir, "feed_files"))
    model_location = resolve_model_location(data_dir, folder, model)
    table = CatalogTable(folder / "predictions")
    return scoring.score_to_table(
        feed, model_location, table, folder / "progress"
    ).catch_up()


def stream_score_to_console(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Print actual and predicted sales for the feed; return all rows, including unprinted ones."""
    folder = resolve_job_folder(spark, output)
    feed = stream_table(spark, data_dir, "sale_feed")
    model_location = resolve_model_location(data_dir, folder, model)
    return scoring.score_to_console(
        feed, model_location, folder, keep_rows=True
    ).catch_up()


def feed_csv_stream_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the incoming CSV files into typed records with their source file and line number."""
    feed = parse_feed_files(stream_table(spark, data_dir, "feed_files"))
    return append_to_folder(feed, resolve_job_folder(spark, output)).catch_up()


def stream_clean_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Filter the feed to scorable records and append them to the output folder."""
    feed = stream_table(spark, data_dir, "sale_feed", files_per_batch=files_per_batch)
    return records.clean_records(feed, resolve_job_folder(spark, output)).catch_up()


def stream_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode live records with category indexes fitted on the history, handling unseen labels."""
    index = CategoryIndex.fit(
        get_complete_listings(read_table(spark, data_dir, "game_history"))
    )
    feed = stream_table(spark, data_dir, "sale_feed")
    return records.encode_records(
        feed, index, resolve_job_folder(spark, output)
    ).catch_up()


def stream_drop_resent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate live records, including those from redelivered files."""
    feed = stream_table(spark, data_dir, "sale_feed")
    return records.deduplicate_records(
        feed, resolve_job_folder(spark, output)
    ).catch_up()


def stream_history_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect new games and changed sales by comparing each live record with its listing."""
    feed = stream_table(spark, data_dir, "sale_feed")
    listings = read_table(spark, data_dir, "game_history")
    return records.compare_records_to_history(
        feed, listings, resolve_job_folder(spark, output)
    ).catch_up()


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the feed's record counts and reported sales by hour and genre."""
    feed = stream_table(spark, data_dir, "sale_feed")
    return totals.hourly_sales(feed, resolve_job_folder(spark, output)).catch_up()


def stream_genre_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the feed's KPIs per genre: record count, total sales, best year and top platform."""
    feed = stream_table(spark, data_dir, "sale_feed")
    return totals.genre_kpis(feed, resolve_job_folder(spark, output)).catch_up()


def stream_daily_top_publishers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily top ten publishers by reported sales."""
    feed = stream_table(spark, data_dir, "sale_feed")
    return totals.daily_top_publishers(
        feed, resolve_job_folder(spark, output)
    ).catch_up()


def stream_activity_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the feed into activity periods and measure the gaps between them."""
    feed = stream_table(spark, data_dir, "sale_feed")
    return totals.sending_periods(feed, resolve_job_folder(spark, output)).catch_up()


def stream_accuracy_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag ten-minute windows in which too many predictions exceed the error tolerance."""
    predictions = stream_table(spark, data_dir, "prediction_log")
    return totals.accuracy_alerts(
        predictions, resolve_job_folder(spark, output)
    ).catch_up()


def live_view_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a view of the latest 25 predictions, total row count and latest timestamp."""
    predictions = stream_table(spark, data_dir, "prediction_log")
    return views.maintain_live_view(
        predictions, resolve_job_folder(spark, output)
    ).catch_up()


def stream_upsert_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each game's latest actual and predicted sales into a table."""
    predictions = stream_table(spark, data_dir, "prediction_log")
    return views.maintain_latest_per_game(
        predictions, resolve_job_folder(spark, output)
    ).catch_up()
