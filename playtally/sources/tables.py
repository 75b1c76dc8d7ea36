"""Batch and streaming readers for the Parquet tables in a data folder.

Table ``NAME`` is stored at ``NAME.parquet``, as either a single file or a folder. Schemas are
predefined, so opening a table does not trigger a Spark job.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playtally.errors import InputNotFoundError
from playtally.schemas import INPUT_TABLE_SCHEMAS
from playtally.storage.folders import Location
from playtally.storage.tables import create_empty_df

_logger = logging.getLogger(__name__)

# By default, Spark silently skips files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"

# Repartitioning key for each table of raw CSV text.
_RAW_TEXT_KEYS = {"history_csv": "line_no", "feed_files": "file_id"}

# Minimum stored bytes per task, and the typical Parquet row group size.
_TASK_BYTES = 256 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read an input table. With ``missing_ok``, return an empty DataFrame if it is missing."""
    table = Location(spark, f"{data_dir}/{name}.parquet")
    if not check_exists(table, f"Table {name}", missing_ok):
        return create_empty_df(spark, INPUT_TABLE_SCHEMAS[name])
    return _repartition_raw_text(
        spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(table.uri), name, table
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing files and, if it is a folder, any files added later."""
    table = require_exists(
        Location(spark, f"{data_dir}/{name}.parquet"), f"Table {name}"
    )
    # File streams accept folders and globs but not single files, so match a file with a glob.
    path = (
        f"{table.uri.removesuffix(table.name)}{{{table.name}}}"
        if table.is_file()
        else table.uri
    )
    return create_file_stream_reader(
        spark, INPUT_TABLE_SCHEMAS[name], files_per_batch
    ).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader. Without ``files_per_batch``, a batch reads the whole backlog."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def require_exists(location: Location, description: str) -> Location:
    """Return ``location``, or raise ``InputNotFoundError`` if it does not exist."""
    if not location.exists():
        raise InputNotFoundError(f"{description} was not found at {location.uri}.")
    return location


def check_exists(location: Location, description: str, missing_ok: bool) -> bool:
    """Like ``require_exists``, but with ``missing_ok``, warn and return False if it is missing."""
    if missing_ok and not location.exists():
        _logger.warning(
            "%s was not found at %s and reads as empty.", description, location.uri
        )
        return False
    require_exists(location, description)
    return True


def _repartition_raw_text(df: DataFrame, name: str, table: Location) -> DataFrame:
    """Repartition a raw text table that may have too few row groups to use all cores.

    Parsing the text costs far more than shuffling it. Larger tables are not repartitioned.
    """
    if name not in _RAW_TEXT_KEYS:
        return df
    parallelism = table.spark.sparkContext.defaultParallelism
    size_bytes = table.size()
    num_partitions = min(parallelism, size_bytes // _TASK_BYTES)
    should_repartition = (
        num_partitions > 1 and size_bytes < parallelism * _ROW_GROUP_BYTES
    )
    return (
        df.repartition(num_partitions, _RAW_TEXT_KEYS[name])
        if should_repartition
        else df
    )
