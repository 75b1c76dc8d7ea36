"""Temporary storage for large intermediate tables needed only to materialize a small result."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from playtally.storage.folders import resolve_job_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to shared storage as Parquet and reads it back.

    Staged tables survive executor loss, so Spark can delete their upstream shuffle files
    immediately. The tables are deleted on exit: ``materialize`` any result that must outlive them.
    """
    folder = resolve_job_folder(spark)
    table_ids = count()

    def stage_table(df: DataFrame) -> DataFrame:
        path = (folder / f"table-{next(table_ids)}").uri
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield stage_table
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        folder.remove()
