"""Order-dependent operations that avoid shuffling a whole table or group to a single task.

Some operations salt skewed keys with the source partition ID. Unlike a random salt, the partition
ID stays the same when a task is retried.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from playtally.storage.folders import materialize

SortOrder = Sequence[Column | str]

_RANKING_SHARDS = 256
_WINDOW_BLOCK_ROWS = 4096
_BUCKETS_PER_RANK = 8

# Maximum number of groups whose prefilter thresholds are broadcast.
MAX_SHORTLISTED_GROUPS = 1000

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_COUNTER_BITS = 33


def top_n_per_group(
    rows: DataFrame, group_columns: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``pos`` column.

    Spark applies the limit within each task before shuffling. The remaining rows are then merged
    in shards, so the final task for a group receives a bounded number of rows at any input size.
    """

    def rank_and_limit(candidates: DataFrame, *keys: str) -> DataFrame:
        pos = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn("pos", pos).filter(col("pos") <= limit)

    sharded_df = rows.withColumn("_shard", spark_partition_id() % _RANKING_SHARDS)
    return rank_and_limit(
        rank_and_limit(sharded_df, *group_columns, "_shard").drop("_shard", "pos"),
        *group_columns,
    )


def prefilter_top_n(
    rows: DataFrame, group_column: str, value: str, limit: int
) -> DataFrame:
    """Return a small superset of each group's ``limit`` smallest rows by ``value``, nulls last.

    This reduces the number of wide rows that ``top_n_per_group`` has to sort. Each group's values
    are hashed into buckets, and the ``limit``-th smallest bucket minimum is a safe upper bound.
    Only the largest groups are filtered; the rest, and any with too few values, pass through.
    """
    bucket = pmod(xxhash64(value), lit(_BUCKETS_PER_RANK * limit))
    threshold = get(sort_array(collect_list("minimum")), limit - 1)
    group_thresholds = (
        rows.groupBy(col(group_column).alias("_group"), bucket)
        .agg(F.min(value).alias("minimum"), count("*").alias("size"))
        .groupBy("_group")
        .agg(threshold.alias("_cut_off"), F.sum("size").alias("size"))
        .orderBy(desc("size"))
        .limit(MAX_SHORTLISTED_GROUPS)
        .drop("size")
    )
    return (
        rows.join(
            broadcast(group_thresholds),
            col(group_column).eqNullSafe(col("_group")),
            "left",
        )
        .filter(col("_cut_off").isNull() | (col(value) <= col("_cut_off")))
        .select(rows.columns)
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values (nulls sort lowest).

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(rows.columns)


def with_row_index(
    rows: DataFrame, order: SortOrder, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (all by default) with a global 0-based row index, ``pos``.

    Rows are range-partitioned and sorted; only partition sizes are collected to the driver. The
    sorted rows are materialized because range bounds are sampled and may change on recomputation.
    """
    sorted_df = materialize(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(*(keep or rows.columns), monotonically_increasing_id().alias("pos"))
    )
    partition_id = shiftright("pos", _ROW_COUNTER_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        "pos", partition_offset + col("pos") % 2**_ROW_COUNTER_BITS
    )


def with_trailing_window(
    rows: DataFrame, window_size: int, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add rolling aggregates over each row and the preceding ``window_size - 1`` rows.

    Requires ``pos`` from ``with_row_index``. Blocks of rows are processed in parallel. The last
    rows of each block are replicated into the next block to complete its first window frames.
    """
    block_size = max(_WINDOW_BLOCK_ROWS, window_size)
    block_id = expr(f"pos div {block_size}")
    last_block_id = expr(f"(pos + {window_size - 1}) div {block_size}")
    window = Window.partitionBy("_block").orderBy("pos").rowsBetween(1 - window_size, 0)
    return (
        rows.withColumn("_block", explode(sequence(block_id, last_block_id)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col("_block") == block_id)
        .drop("_block")
    )


def lower_median(
    rows: DataFrame, group_column: str, value: str, weight: str
) -> DataFrame:
    """Compute the exact weighted lower ``median`` of each group's non-null values.

    Each row counts ``weight`` times. Distinct values are range-partitioned evenly, the partition
    totals identify which partition contains the median, and only that partition is sorted.
    """
    value_counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(group_column, value)
        .agg(F.sum(weight).alias("_n"))
    )
    partitioned_counts = materialize(
        value_counts.repartitionByRange(group_column, value).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_column)
    median_position = shiftright(F.sum("_n").over(group_window) + 1, 1)
    partition_offset = F.sum("_n").over(group_window.orderBy("_range")) - col("_n")
    median_partitions = (
        partitioned_counts.groupBy(group_column, "_range")
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_place", median_position - partition_offset)
        .filter(col("_place").between(1, col("_n")))
        .select(struct(group_column, "_range").alias("_middle"), "_place")
    )
    return (
        partitioned_counts.join(
            median_partitions, struct(group_column, "_range") == col("_middle")
        )
        .withColumn("_reached", F.sum("_n").over(group_window.orderBy(value)))
        .filter(col("_reached") >= col("_place"))
        .groupBy(group_column)
        .agg(F.min(value).alias("median"))
    )
