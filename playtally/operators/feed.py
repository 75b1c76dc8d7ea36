"""Content, timeliness and activity metrics for the live feed."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lag,
    lead,
    min_by,
    when,
    window,
    xxhash64,
)

from playtally.functions.missing import finite_or_null
from playtally.functions.sales import sum_sales
from playtally.functions.times import seconds_between
from playtally.operators.cleaning import (
    is_scorable,
    filter_scorable,
    filter_valid_event_times,
    with_event_time,
)
from playtally.operators.ordering import lower_median
from playtally.storage.folders import materialize

# Producers write a file every five seconds; a record with a longer delay is late.
LATE_AFTER_SECONDS = 5

# A gap longer than this between consecutive records ends a session.
SESSION_GAP_SECONDS = 60

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def arrival_day() -> Column:
    """Return the date on which a record's file arrived."""
    return col("arrived_at").cast("date").alias("arrival_day")


def compute_arrival_quality(feed: DataFrame) -> DataFrame:
    """Compute daily counts of invalid, early and late records, with arrival delay statistics."""
    # Records in a file mostly share a timestamp, so pre-aggregate to parse it only once.
    timestamp_counts = feed.groupBy("file_id", "arrived_at", "transaction_time").agg(
        count("*").alias("records"), count_if(~is_scorable()).alias("unscorable")
    )
    timestamp_counts = materialize(
        with_event_time(timestamp_counts).select(
            arrival_day(),
            "file_id",
            "records",
            "unscorable",
            seconds_between(col("event_time"), col("arrived_at")).alias("delay"),
        )
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    delay = col("delay")
    daily_stats = timestamp_counts.groupBy("arrival_day").agg(
        F.sum("records").alias("records"),
        count_distinct("file_id").alias("files"),
        F.sum("unscorable").alias("unscorable"),
        count_records_where(delay.isNull()).alias("bad_times"),
        count_records_where(delay < 0).alias("early"),
        count_records_where(delay > LATE_AFTER_SECONDS).alias("late"),
        F.max(delay).alias("max_delay"),
    )
    medians = lower_median(timestamp_counts, "arrival_day", "delay", "records")
    return daily_stats.join(medians, "arrival_day", "left").select(
        *daily_stats.columns[:-1], col("median").alias("median_delay"), "max_delay"
    )


def compute_segment_totals(records: DataFrame) -> DataFrame:
    """Compute control totals per genre and platform for reconciling a table with the feed."""
    sales = finite_or_null(col("global_sales"))
    return records.groupBy("genre", "platform").agg(
        count("*").alias("records"),
        count_distinct("file_id").alias("files"),
        count_if(sales.isNull()).alias("without_sales"),
        sum_sales(sales).alias("total_sales"),
        F.max("transaction_time").alias("newest_time"),
    )


def estimate_daily_cardinality(feed: DataFrame) -> DataFrame:
    """Estimate the number of distinct games and publishers per day and genre."""
    return (
        filter_scorable(feed)
        .groupBy(arrival_day(), "genre")
        .agg(
            count("*").alias("records"),
            _estimate_distinct(col("game_rank")).alias("games"),
            # Hash the name because the sketch ignores empty strings.
            _estimate_distinct(xxhash64("publisher")).alias("publishers"),
        )
    )


def find_frequent_publishers(feed: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return publishers that account for at least ``min_percent`` percent of scorable records.

    The counts are exact. Grouping by publisher is distributed across the cluster, whereas a
    frequent-items sketch would be merged by a single task.
    """
    counts = filter_scorable(feed).groupBy("publisher").agg(count("*").alias("records"))
    with_total = counts.withColumn(
        "total_records", counts.agg(F.sum("records")).scalar()
    )
    return with_total.filter(col("records") * 100 >= col("total_records") * min_percent)


def aggregate_activity_windows(feed: DataFrame) -> DataFrame:
    """Compute the first and last event time and record count per tumbling window (batch or stream).

    The window duration equals the session gap, so all records in a window belong to one session.
    """
    window_start = window("event_time", f"{SESSION_GAP_SECONDS} seconds")["start"]
    return (
        filter_valid_event_times(feed)
        .groupBy(window_start.alias("slot_start"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("records"),
        )
    )


def sessionize_activity(activity: DataFrame) -> DataFrame:
    """Merge ``aggregate_activity_windows`` output into sessions, with the preceding gap in seconds.

    Days are processed in parallel. Only a day's first and last sessions can cross a day boundary,
    so the final global pass sees at most two rows per day.
    """
    first_time = col("first_time")
    previous_end = col("previous_end")
    day_window = Window.partitionBy("day").orderBy("first_time")
    activity = activity.withColumn("day", first_time.cast("date"))
    sessions = _merge_adjacent_spans(
        activity.withColumn("previous_end", lag("last_time").over(day_window)),
        day_window,
    )
    sessions = sessions.withColumn(
        "at_edge", previous_end.isNull() | lead(first_time).over(day_window).isNull()
    )

    global_window = Window.orderBy("first_time")
    boundary_sessions = sessions.filter("at_edge").withColumn(
        "previous_end", coalesce(previous_end, lag("last_time").over(global_window))
    )
    interior_sessions = sessions.filter(~col("at_edge")).drop("at_edge")
    return interior_sessions.unionByName(
        _merge_adjacent_spans(boundary_sessions, global_window)
    ).select(
        "first_time",
        "last_time",
        "records",
        seconds_between(previous_end, first_time)
        .cast("bigint")
        .alias("silent_seconds"),
    )


def _merge_adjacent_spans(spans: DataFrame, window_spec: WindowSpec) -> DataFrame:
    gap = seconds_between(col("previous_end"), col("first_time"))
    session_start = when(gap.isNull() | (gap > SESSION_GAP_SECONDS), col("first_time"))
    return (
        spans.withColumn("opened_at", F.max(session_start).over(window_spec))
        .groupBy("opened_at")
        .agg(
            F.min("day").alias("day"),
            min_by("previous_end", "first_time").alias("previous_end"),
            F.max("last_time").alias("last_time"),
            F.sum("records").alias("records"),
        )
        .withColumnRenamed("opened_at", "first_time")
    )


def _estimate_distinct(value: Column) -> Column:
    sketch = hll_sketch_agg(value, _SKETCH_BITS)
    # Union the sketch with itself: a merged sketch's estimate is independent of input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
