"""Left joins to lookup tables with unique keys, for inputs whose join key may be skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from playtally.storage.folders import Location, materialize

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_KEYS = 1_000_000

_NUM_SALTS = 32

_ROWS_PER_BUCKET = 50_000
_MAX_BUCKETS = 16_384


class BucketedTable:
    """A copy of a table in a new directory, hash-partitioned by key for frequent small lookups."""

    def __init__(self, df: DataFrame, key: str, location: Location):
        n_buckets = min(1 + df.count() // _ROWS_PER_BUCKET, _MAX_BUCKETS)
        key_hash = F.hash(col(key).cast(df.schema[key].dataType))
        self._bucket = pmod(key_hash, lit(n_buckets))
        bucketed = df.withColumn("bucket", self._bucket)
        bucketed.repartition("bucket").write.partitionBy("bucket").parquet(location.uri)
        self._stored = location.spark.read.schema(bucketed.schema).parquet(location.uri)

    def buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the buckets that may contain the keys in ``df``, pruning all other partitions."""
        bucket_ids = [
            bucket for (bucket,) in df.select(self._bucket).distinct().collect()
        ]
        return self._stored.filter(col("bucket").isin(bucket_ids)).drop("bucket")


def join_lookup(
    df: DataFrame, table: DataFrame, key: str, table_bytes: int
) -> DataFrame:
    """Left join a batch or streaming DataFrame to a lookup table of known size.

    A small table is broadcast. A larger one is replicated across salt values, so that rows with
    a hot key are spread across several tasks.
    """
    if table_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(table), key, "left")
    salted_rows = df.withColumn("_salt", spark_partition_id() % _NUM_SALTS)
    salted_table = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    return salted_rows.join(salted_table.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


def join_large_lookup(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join a batch to a lookup table with a few numeric columns and any number of rows.

    Lookup rows for the batch's most frequent keys are selected in one scan and broadcast. For a
    typical micro-batch this covers every key, so neither side is shuffled. Above
    ``MAX_BROADCAST_KEYS``, the remaining keys use a regular join, and none of them can be hot.
    """
    has_key = col(key).isNotNull()
    key_counts = materialize(df.filter(has_key).groupBy(key).count())
    n_keys, n_keyed_rows = key_counts.agg(count("*"), F.sum("count")).first()

    def broadcast_join(left_df: DataFrame, join_keys: DataFrame) -> DataFrame:
        filtered_lookup = table.join(broadcast(join_keys), key, "left_semi")
        return left_df.join(broadcast(filtered_lookup), key, "left")

    if n_keys <= MAX_BROADCAST_KEYS:
        return broadcast_join(df, key_counts.select(key))

    hot_keys = key_counts.filter(
        col("count") > n_keyed_rows / MAX_BROADCAST_KEYS
    ).select(key)
    flagged = df.join(broadcast(hot_keys.withColumn("_hot", lit(True))), key, "left")
    is_hot_or_null = col("_hot").isNotNull() | ~has_key
    hot_rows = flagged.filter(is_hot_or_null)
    cold_rows = flagged.filter(~is_hot_or_null)
    return (
        broadcast_join(hot_rows, hot_keys)
        .unionByName(cold_rows.join(table, key, "left"))
        .drop("_hot")
    )
