"""Running sums within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

_BLOCKS_PER_GROUP = 1024


def with_offsets(
    docs: DataFrame,
    group_cols: Sequence[str],
    amount: Column,
    first: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over the preceding documents in the same group.

    Each group is ordered by the ``first`` columns and then pseudo-randomly by a seeded hash of
    ``doc_id``, so the order is independent of partitioning. The hash also splits the group into
    blocks that are summed separately, so only the block totals of a group, not all of its rows,
    have to be processed by a single task.
    """
    doc_hash = xxhash64(col("doc_id").cast("long"), lit(seed))
    block_key = struct(
        *group_cols, *first, pmod(doc_hash, lit(_BLOCKS_PER_GROUP)).alias("block_no")
    )
    keyed_df = docs.withColumns({"_block": block_key, "_amount": amount.cast("long")})

    def sum_preceding(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_amount").over(running_window) - col("_amount")

    group_window = Window.partitionBy(
        *(f"_block.{name}" for name in group_cols)
    ).orderBy("_block")
    block_offsets_df = (
        keyed_df.groupBy("_block")
        .agg(F.sum("_amount").alias("_amount"))
        .select("_block", sum_preceding(group_window).alias("_start"))
    )
    offset_in_block = sum_preceding(
        Window.partitionBy("_block").orderBy(doc_hash, "doc_id")
    )
    return keyed_df.join(block_offsets_df, "_block").select(
        *docs.columns, (col("_start") + offset_in_block).alias("offset")
    )
