"""Streaming jobs that apply record-level transformations to the live feed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.types import StructType

from playtally.functions.missing import nullify_non_finite
from playtally.model.categories import FEATURE_COLUMNS, CategoryIndex
from playtally.operators.cleaning import filter_scorable
from playtally.operators.lookups import BucketedTable
from playtally.operators.reconcile import COMPARISON_SCHEMA, compare_with_listings
from playtally.schemas import SALE_RECORD_SCHEMA, SALES_COLUMNS
from playtally.storage.catalog import CatalogTable
from playtally.storage.folders import Location, resolve_job_folder
from playtally.storage.partitions import BatchPartitionedTable
from playtally.streaming.job import (
    LARGE_STATE_SETTINGS,
    StreamJob,
    append_to_folder,
    append_to_table,
    for_each_batch,
    get_table_folder,
)


def clean_records(feed: DataFrame, folder: Location) -> StreamJob:
    """Append scorable records, replacing non-finite numbers with null."""
    cleaned = nullify_non_finite(filter_scorable(feed)).select(
        "file_id", "line_no", *SALE_RECORD_SCHEMA.names
    )
    return append_to_folder(cleaned, folder)


def clean_records_to_table(
    feed: DataFrame,
    table: CatalogTable,
    checkpoint_root: Location,
    *,
    reset: bool = False
) -> StreamJob:
    """Like ``clean_records``, but write to a catalog table.

    With ``reset``, both the table and the checkpoint are reset, so the whole feed is reprocessed
    and each record is written exactly once.
    """
    if reset:
        table.reset()
    return append_to_table(
        nullify_non_finite(filter_scorable(feed)), table, checkpoint_root
    )


def encode_records(
    feed: DataFrame, index: CategoryIndex, folder: Location
) -> StreamJob:
    """Append the model features for each scorable record, using a fixed category index."""
    encoded = index.encode(filter_scorable(feed)).select(
        "file_id", "line_no", *FEATURE_COLUMNS
    )
    return append_to_folder(encoded, folder)


def deduplicate_records(feed: DataFrame, folder: Location) -> StreamJob:
    """Append the first occurrence of each record, dropping duplicates however late they arrive.

    The state store holds a SHA-256 digest of each record. Records are first deduplicated map-side,
    so that a very frequent record does not skew the shuffle.
    """
    # Adding zero normalizes -0.0 to 0.0; the two would otherwise serialize to different JSON.
    normalized_cols = [
        (col(name) + 0.0).alias(name) if name in SALES_COLUMNS else name
        for name in SALE_RECORD_SCHEMA.names
    ]
    digest = unhex(sha2(to_json(struct(*normalized_cols)), 256))
    records = _deduplicate_within_arrow_batches(
        nullify_non_finite(feed).select(SALE_RECORD_SCHEMA.names)
    )
    # Digests do not compress, so partition by the expression and add the column after the shuffle.
    deduped = (
        records.repartition(digest)
        .withColumn("digest", digest)
        .dropDuplicates(["digest"])
    )
    return append_to_folder(
        deduped.select(SALE_RECORD_SCHEMA.names), folder, LARGE_STATE_SETTINGS
    )


def compare_records_to_history(
    feed: DataFrame, listings: DataFrame, folder: Location
) -> StreamJob:
    """Compare each scorable record with its game's historical listing and append the result.

    A stream-static join would shuffle the full history on every batch. Instead, the history is
    bucketed by rank once per run, and each batch reads only the buckets for its games.
    """
    table = BatchPartitionedTable(
        get_table_folder(folder), StructType.fromDDL(COMPARISON_SCHEMA)
    )
    historical_sales = listings.select("game_rank", "global_sales")
    history = BucketedTable(
        historical_sales, "game_rank", resolve_job_folder(folder.spark)
    )

    def compare_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            compare_with_listings(batch_df, history.buckets_of(batch_df)), batch_id
        )

    records = filter_scorable(feed).select(
        "file_id", "line_no", "game_rank", "global_sales"
    )
    return for_each_batch(records, "append", compare_batch, folder, table.read)


def _deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch (10,000 rows by default) without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step. An aggregation does, but it would keep
    entire rows in the state store.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
