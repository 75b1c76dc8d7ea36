"""Streaming aggregations over the live feed and the prediction stream.

Running totals are kept in Spark's state store. After each batch, updated totals are upserted into
a Parquet table partitioned by day, and only the affected partitions are rewritten.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, window
from pyspark.sql.types import StructType

from playtally.functions.missing import nullify_non_finite
from playtally.functions.sales import sum_sales
from playtally.operators.accuracy import (
    compute_absolute_errors,
    count_outside_tolerance,
)
from playtally.operators.cleaning import filter_scorable, filter_valid_event_times
from playtally.operators.feed import sessionize_activity, aggregate_activity_windows
from playtally.operators.market import (
    TOP_LIST_ROWS,
    sales_sort_order,
    compute_kpis,
    aggregate_sales,
)
from playtally.operators.ordering import greatest_per_key, top_n_per_group
from playtally.storage.folders import Location
from playtally.storage.partitions import BatchPartitionedTable, PartitionedTable
from playtally.storage.tables import create_empty_df
from playtally.streaming.job import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    StreamJob,
    for_each_batch,
    get_last_committed_batch_id,
    get_table_folder,
)

# Alert when a window has at least this many rows and over this percentage are outside tolerance.
ALERT_MIN_RECORDS = 25
ALERT_MISS_PERCENT = 10


def hourly_sales(feed: DataFrame, folder: Location) -> StreamJob:
    """Aggregate record counts and reported sales by genre in hourly tumbling windows."""
    totals = (
        filter_valid_event_times(_clean_sales_records(feed))
        .groupBy(_window_start("1 hour").alias("hour_start"), "genre")
        .agg(
            count("*").alias("records"),
            count("global_sales").alias("with_sales"),
            sum_sales(col("global_sales")).alias("total_sales"),
        )
    )
    return _upsert_by_day(totals, folder, "hour_start", "genre")


def accuracy_alerts(
    predictions: DataFrame,
    folder: Location,
    duration: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamJob:
    """Aggregate prediction error in sliding windows, setting ``alert`` on a high miss rate."""
    records = col("records")
    misses = col("misses")
    should_alert = (records >= ALERT_MIN_RECORDS) & (
        misses * 100 > records * ALERT_MISS_PERCENT
    )
    window_metrics = (
        filter_valid_event_times(compute_absolute_errors(predictions))
        .groupBy(_window_start(duration, slide).alias("window_start"))
        .agg(
            count("*").alias("records"),
            count_outside_tolerance().alias("misses"),
            avg("error").alias("mae"),
        )
        .withColumn("alert", should_alert)
    )
    return _upsert_by_day(window_metrics, folder, "window_start")


def sending_periods(feed: DataFrame, folder: Location) -> StreamJob:
    """Track the feed's activity sessions and the gaps between them.

    The state holds one row per minute regardless of feed volume. Sessionization happens at read
    time, so a late record can still merge two sessions.
    """
    activity_job = _upsert_by_day(
        aggregate_activity_windows(feed), folder, "slot_start"
    )
    return replace(activity_job, read=lambda: sessionize_activity(activity_job.read()))


def genre_kpis(feed: DataFrame, folder: Location) -> StreamJob:
    """Compute the market report's four KPIs per genre, writing a new snapshot for each batch."""
    totals = aggregate_sales(
        _clean_sales_records(feed), "genre", "release_year", "platform"
    )

    def compute_genre_kpis(batch_df: DataFrame) -> DataFrame:
        return compute_kpis(batch_df, ["genre"]).withColumnRenamed(
            "total_games", "records"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(compute_genre_kpis(batch_df), batch_id)

    def read() -> DataFrame:
        return table.read(get_last_committed_batch_id(folder))

    schema = compute_genre_kpis(create_empty_df(folder.spark, totals.schema)).schema
    table = BatchPartitionedTable(get_table_folder(folder), schema)
    return for_each_batch(
        totals, "complete", write_batch, folder, read, settings=SMALL_STATE_SETTINGS
    )


def daily_top_publishers(
    feed: DataFrame, folder: Location, limit: int = TOP_LIST_ROWS
) -> StreamJob:
    """Rank each day's top publishers by reported sales.

    Totals are kept for all publishers, so one that drops out of the ranking can re-enter with its
    full total. Only the days affected by a batch are re-ranked.
    """
    totals = (
        filter_valid_event_times(_clean_sales_records(feed))
        .groupBy(col("event_time").cast("date").alias("sale_day"), "publisher")
        .agg(
            count("*").alias("records"),
            sum_sales(col("global_sales")).alias("total_sales"),
        )
    )
    totals_table = PartitionedTable(folder / "totals", totals.schema, "sale_day")
    ranking_schema = StructType(list(totals.schema)).add("pos", "integer")
    ranking_table = PartitionedTable(
        get_table_folder(folder), ranking_schema, "sale_day"
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        days = totals_table.upsert(
            updates, batch_id, _make_latest_totals_selector("sale_day", "publisher")
        )
        top_publishers = top_n_per_group(
            totals_table.read(days), ["sale_day"], sales_sort_order("publisher"), limit
        )
        ranking_table.write(top_publishers, days, batch_id)

    def read() -> DataFrame:
        return ranking_table.read().select(
            "sale_day", "pos", "publisher", "records", "total_sales"
        )

    return for_each_batch(
        totals, "update", write_batch, folder, read, settings=LARGE_STATE_SETTINGS
    )


def _clean_sales_records(feed: DataFrame) -> DataFrame:
    return nullify_non_finite(filter_scorable(feed))


def _window_start(duration: str, slide: str | None = None) -> Column:
    return window("event_time", duration, slide)["start"]


def _make_latest_totals_selector(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that selects each key's latest total, i.e. the highest record count."""
    return partial(greatest_per_key, keys=keys, order=["records"])


def _upsert_by_day(
    totals: DataFrame, folder: Location, time_col: str, *keys: str
) -> StreamJob:
    df = totals.withColumn("day", col(time_col).cast("date"))
    table = PartitionedTable(get_table_folder(folder), df.schema, "day")
    upsert = partial(
        table.upsert, combine=_make_latest_totals_selector(time_col, *keys)
    )
    return for_each_batch(
        df,
        "update",
        upsert,
        folder,
        lambda: table.read().drop("day"),
        settings=SMALL_STATE_SETTINGS,
    )
