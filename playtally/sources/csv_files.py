"""CSV sources: the historical export and the live feed files.

Each source arrives either as files or as raw text in a table, and both forms use the same parser.
Fields are read as strings and cast individually, so a malformed value or an unexpected field count
neither fails the job nor affects adjacent values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, left, length, posexplode, translate, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from playtally.functions.csv_text import (
    CSV_OPTIONS,
    has_valid_quoting,
    split_cells,
    split_lines,
)
from playtally.functions.missing import text_or_null, nullify_non_finite
from playtally.functions.numbers import to_decimal, to_integer, to_year
from playtally.functions.once import evaluate_once
from playtally.schemas import CSV_HEADER, LISTING_SCHEMA, SALE_RECORD_SCHEMA
from playtally.sources.tables import (
    create_file_stream_reader,
    check_exists,
    require_exists,
)
from playtally.storage.folders import Location
from playtally.storage.tables import create_empty_df

# Each feed file is read in full by a single task, so limit output files to a few megabytes.
_RECORDS_PER_FILE = 50_000

_TEXT_SCHEMA = StructType([StructField("value", StringType())])


def read_export(
    spark: SparkSession, path: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read typed listings, including incomplete ones, from an export file or folder.

    Lines with invalid quoting are skipped because their field boundaries are ambiguous.
    """
    export = Location(spark, path)
    if not check_exists(export, "The CSV export", missing_ok):
        return create_empty_df(spark, LISTING_SCHEMA)
    line = F.col("value")
    line_text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    lines = spark.read.text(export.uri, lineSep="\n").select(
        line_text.alias("line_text")
    )
    return parse_export_lines(lines.filter(has_valid_quoting(F.col("line_text"))))


def filter_export_data_lines(lines: DataFrame) -> DataFrame:
    """Drop export rows whose ``line_text`` is empty or a header."""
    line = F.col("line_text")
    return lines.filter((line != "") & ~line.startswith(f"{CSV_HEADER[0]},"))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines into typed listings, keeping other columns (e.g. ``line_no``) first."""
    extra_cols = lines.drop("line_text").columns
    raw_df = split_lines_into_columns(
        filter_export_data_lines(lines), LISTING_SCHEMA.names, extra_cols
    )
    return nullify_non_finite(raw_df.select(*extra_cols, *_listing_columns()))


def read_feed_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Stream files from a folder through ``parse_feed_files``, using each path as ``file_id``.

    If ``archive`` is set, Spark moves processed files there to keep the source listing small for
    long-running streams. It must be outside the source folder and on the same file system.
    """
    source_folder = require_exists(Location(spark, path), "The watched folder")
    reader = create_file_stream_reader(spark, _TEXT_SCHEMA, files_per_batch)
    if archive is not None:
        reader.options(
            cleanSource="archive", sourceArchiveDir=Location(spark, archive).uri
        )
    files = reader.text(source_folder.uri, wholetext=True).select(
        "_metadata.file_path", "value"
    )
    return parse_feed_files(files.toDF("file_id", "file_text"))


def parse_feed_files(files: DataFrame) -> DataFrame:
    """Parse a batch or stream of feed files into sale records with ``file_id`` and ``line_no``.

    The first line of each file is always treated as a header and skipped.
    """
    numbered_lines = posexplode(split_lines(F.col("file_text"))).alias("i", "line_text")
    lines = (
        files.select("file_id", numbered_lines)
        .filter((F.col("i") > 0) & (F.col("line_text") != ""))
        .withColumn("line_no", F.col("i") + 1)
    )
    raw_df = split_lines_into_columns(
        lines, SALE_RECORD_SCHEMA.names, keep=["file_id", "line_no"]
    )
    return nullify_non_finite(raw_df.select("file_id", "line_no", *_record_columns()))


def write_feed_files(records: DataFrame, path: str) -> None:
    """Append sale records to a source folder as CSV files that ``read_feed_stream`` can read back.

    Spark exposes each file only once it is complete and gives it a unique name. This matters
    because a file stream ignores new content at a path it has already seen. Line breaks in values
    are replaced with spaces; records otherwise round-trip unchanged.
    """
    columns = [
        (
            translate(field.name, "\r\n", "  ")
            if field.dataType == StringType()
            else field.name
        )
        for field in SALE_RECORD_SCHEMA
    ]
    writer = records.select(columns).toDF(*CSV_HEADER).write.mode("append")
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        str(path), header=True
    )


def split_lines_into_columns(
    lines: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Split ``line_text`` into named columns by position, with null for missing fields."""
    split_df = lines.select(
        *keep, evaluate_once(split_cells(F.col("line_text"))).alias("cells")
    )
    return split_df.select(
        *keep, *[get("cells", i).alias(name) for i, name in enumerate(names)]
    )


def _cast_field(field: StructField) -> Column:
    col = F.col(field.name)
    if field.dataType == StringType():
        return when(col != "", col)
    return (
        to_decimal(col)
        if field.dataType == DoubleType()
        else to_integer(col, field.dataType)
    )


def _record_columns() -> list[Column]:
    """Build strict casts for the feed: ``N/A`` stays a string and ``2006.0`` is an invalid year."""
    return [_cast_field(field).alias(field.name) for field in SALE_RECORD_SCHEMA]


def _listing_columns() -> list[Column]:
    """Build lenient casts for spreadsheet exports: ``N/A`` is null and ``2006.0`` is a year."""

    def cast_listing_field(field: StructField) -> Column:
        if field.name == "release_year":
            return to_year(F.col(field.name))
        if field.dataType == StringType():
            return text_or_null(F.col(field.name))
        return _cast_field(field)

    return [cast_listing_field(field).alias(field.name) for field in LISTING_SCHEMA]
