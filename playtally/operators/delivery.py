"""Checks that every feed record reached the predictions table exactly once and on time.

Stored predictions are matched to feed records on ``file_id`` and ``line_no``. Heavily duplicated
predictions are pre-aggregated to one row per record to avoid hot keys.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from playtally.functions.missing import finite_or_null, is_finite
from playtally.functions.times import seconds_between, floor_timestamp
from playtally.operators.cleaning import is_scorable, filter_scorable
from playtally.schemas import PREDICTION_SCHEMA

RECORD_KEY = ["file_id", "line_no"]

# A record is slow if it waits longer than one trigger interval of the scoring stream.
SLOW_SECONDS = 5

# Lines are partitioned in blocks of this size, so a very large file still spreads across tasks.
_BLOCK_LINES = 4096

# Maximum number of file ids to broadcast, regardless of table size.
_MAX_BUSY_FILES = 10_000


def reconcile_daily_records(feed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count scorable records that are missing (``lost``) or duplicated (``doubled``) per arrival day.

    ``stray_rows`` counts predictions for unscorable records. Predictions with no matching record
    are counted under a null day. ``stored_rows`` sums to the row count of the predictions table.
    """
    records = feed.select(
        *RECORD_KEY,
        to_date("arrived_at").alias("arrival_day"),
        is_scorable().alias("is_due"),
    )
    is_expected = coalesce("is_due", lit(False))
    copies = coalesce("count", lit(0))
    return (
        records.join(predictions.groupBy(RECORD_KEY).count(), RECORD_KEY, "full")
        .groupBy("arrival_day")
        .agg(
            count("is_due").alias("records"),
            count_if(is_expected).alias("expected"),
            count_if(is_expected & (copies == 0)).alias("lost"),
            count_if(is_expected & (copies > 1)).alias("doubled"),
            F.sum(when(is_expected & (copies > 1), copies - 1).otherwise(0)).alias(
                "extra_rows"
            ),
            F.sum(when(is_expected, 0).otherwise(copies)).alias("stray_rows"),
            F.sum(copies).alias("stored_rows"),
        )
    )


def repair_predictions(
    feed: DataFrame,
    predictions: DataFrame,
    predict: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Return exactly one prediction per scorable record, with the number of stored ``copies``.

    The earliest finite stored prediction (the smallest on ties) is kept and reported as
    ``kept_prediction``. Only records without one are rescored with ``predict(df, column)``.
    """
    valid_prediction = when(
        is_finite(col("ai_prediction")), struct("scored_at", "ai_prediction")
    )
    deduplicated = predictions.groupBy(RECORD_KEY).agg(
        count("*").alias("copies"),
        F.min(valid_prediction)["ai_prediction"].alias("kept_prediction"),
    )
    records = (
        filter_scorable(feed)
        .join(deduplicated, RECORD_KEY, "left")
        .fillna({"copies": 0})
    )
    records = records.withColumn("real_sales", finite_or_null(col("global_sales")))
    kept_prediction = col("kept_prediction")
    already_scored = records.filter(kept_prediction.isNotNull()).withColumn(
        "ai_prediction", kept_prediction
    )
    rescored = predict(records.filter(kept_prediction.isNull()), "ai_prediction")
    columns = [*RECORD_KEY, *PREDICTION_SCHEMA.names, "copies", "kept_prediction"]
    return already_scored.select(columns).union(rescored.select(columns))


def find_orphan_predictions(feed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return stored predictions, including duplicates, that match no scorable record."""
    return predictions.join(filter_scorable(feed), RECORD_KEY, "left_anti")


def compute_hourly_backlog(feed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the latency to first prediction and the ``peak_backlog`` for each arrival hour.

    The peak is the maximum number of records pending at any instant in the hour, regardless of when
    they arrived. Unscored records are excluded, and a record whose ``scored_at`` precedes its
    arrival has zero latency.
    """
    arrived_at = col("arrived_at")
    scored_at = greatest(arrived_at, "scored_at")
    # Wait times are assigned to the start of their hour, so other timestamps hold only backlog deltas.
    events = array(
        _backlog_event(
            arrived_at, change=when(arrived_at.isNotNull(), 1).otherwise(-1)
        ),
        _backlog_event(scored_at, change=-1),
        _backlog_event(
            floor_timestamp(arrived_at, 3600),
            wait=seconds_between(arrived_at, scored_at),
        ),
    )
    wait = col("wait")
    timestamp_stats = (
        _get_scored_arrivals(feed, predictions)
        .select(inline(events))
        .groupBy("time")
        .agg(
            count(wait).alias("records"),
            count_if(wait > SLOW_SECONDS).alias("slow"),
            F.sum(wait.cast("decimal(18,6)")).alias("total_wait"),
            F.max(wait).alias("max_wait"),
            F.sum("change").alias("change"),
        )
        .withColumn("peak", col("change"))
    )
    hourly_stats = _roll_up_spans(
        _roll_up_spans(timestamp_stats, seconds=1), seconds=3600
    )
    # This unpartitioned window holds only one row per hour with activity.
    opening_backlog = _backlog_before(Window.orderBy("time"))
    hourly_stats = hourly_stats.withColumn(
        "peak_backlog", opening_backlog + col("peak")
    )
    return hourly_stats.filter(col("records") > 0).select(
        col("time").alias("hour_start"),
        "records",
        "slow",
        (col("total_wait").cast("double") / col("records")).alias("mean_wait"),
        "max_wait",
        "peak_backlog",
    )


def _get_scored_arrivals(feed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return ``arrived_at`` and the earliest ``scored_at`` for each record that has a prediction.

    Records in a file mostly share timestamps. When co-located, they compress well and pre-aggregate
    to a few rows within one task, whereas a join on the record key would scatter them across all
    tasks.
    """
    time = col("time")
    is_stored = col("is_stored")
    arrivals = feed.select(*RECORD_KEY, col("arrived_at").alias("time"))
    events = arrivals.withColumn("is_stored", lit(False)).unionByName(
        _get_scoring_times(predictions).withColumn("is_stored", lit(True))
    )
    block_id = floor(col("line_no") / _BLOCK_LINES)
    record_window = Window.partitionBy("file_id", block_id, "line_no")
    return (
        events.filter("file_id IS NOT NULL AND line_no IS NOT NULL")
        .repartition("file_id", block_id)
        .select(
            time.alias("arrived_at"),
            F.min(when(is_stored, time)).over(record_window).alias("scored_at"),
            (~is_stored & F.max(is_stored).over(record_window)).alias(
                "is_scored_arrival"
            ),
        )
        .filter("is_scored_arrival")
        .select("arrived_at", "scored_at")
    )


def _get_scoring_times(predictions: DataFrame) -> DataFrame:
    """Return the record key and scoring ``time`` of stored predictions.

    The largest files are deduplicated to the earliest time per record. Any other file has at most
    one block of rows or a tiny share of the total, so it cannot contain a hot key.
    """
    scoring_times = predictions.select(*RECORD_KEY, col("scored_at").alias("time"))
    large_files = (
        scoring_times.groupBy("file_id").count().filter(col("count") > _BLOCK_LINES)
    )
    largest_files = broadcast(
        large_files.orderBy(desc("count"), "file_id").limit(_MAX_BUSY_FILES)
    )
    hot_rows, cold_rows = (
        scoring_times.join(largest_files, "file_id", how)
        for how in ("left_semi", "left_anti")
    )
    return cold_rows.unionByName(
        hot_rows.groupBy(RECORD_KEY).agg(F.min("time").alias("time"))
    )


def _backlog_event(
    time: Column, change: Column | int = 0, wait: Column | None = None
) -> Column:
    return struct(
        time.alias("time"),
        lit(change).alias("change"),
        lit(wait).cast("double").alias("wait"),
    )


def _backlog_before(window_spec: Window) -> Column:
    return F.sum("change").over(window_spec) - col("change")


def _roll_up_spans(spans: DataFrame, seconds: int) -> DataFrame:
    """Roll up time spans into coarser spans of length ``seconds``.

    Each span has a start ``time``, a net backlog ``change`` and a ``peak`` cumulative change. The
    cumulative change of a coarser span is zero until its first sub-span begins.
    """
    span_window = Window.partitionBy("start").orderBy("time")
    initial_peak = when(F.min("time") > col("start"), 0)
    return (
        spans.withColumn("start", floor_timestamp(col("time"), seconds))
        .withColumn("peak", _backlog_before(span_window) + col("peak"))
        .groupBy("start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("records", "slow", "total_wait", "change")
            ),
            F.max("max_wait").alias("max_wait"),
            greatest(F.max("peak"), initial_peak).alias("peak"),
        )
        .withColumnRenamed("start", "time")
    )
