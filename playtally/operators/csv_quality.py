"""Data quality checks on raw CSV text: export column profiling and feed file validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from playtally.functions.csv_text import count_cells, has_open_quote, split_lines
from playtally.functions.missing import MISSING_MARKERS
from playtally.schemas import CSV_HEADER, LISTING_SCHEMA
from playtally.sources.csv_files import (
    split_lines_into_columns,
    filter_export_data_lines,
)

_CELL_KINDS = ("missing_cells", "integer_cells", "decimal_cells", "text_cells")


def profile_columns(lines: DataFrame) -> DataFrame:
    """Count each export column's cells by kind and infer the narrowest type that fits them."""
    valid_lines = filter_export_data_lines(lines).filter(
        ~has_open_quote(col("line_text"))
    )
    cells = split_lines_into_columns(valid_lines, LISTING_SCHEMA.names).select(
        posexplode(array(*LISTING_SCHEMA.names)).alias("index", "cell")
    )
    # Placeholders guarantee one output row per column, even if the export is empty.
    placeholders = lines.sparkSession.range(len(LISTING_SCHEMA), numPartitions=1)
    placeholders = placeholders.select(col("id").cast("int"), lit(None))
    counts = (
        cells.select("index", _classify_cell(col("cell")).alias("kind"))
        .union(placeholders)
        .groupBy("index")
        .agg(*[count_if(col("kind") == kind).alias(kind) for kind in _CELL_KINDS])
    )
    inferred_type = (
        when(col("text_cells") > 0, "string")
        .when(col("decimal_cells") > 0, "double")
        .when(col("integer_cells") > 0, "integer")
        .otherwise("string")
    )
    return counts.select(
        (col("index") + 1).alias("pos"),
        lit(LISTING_SCHEMA.names)[col("index")].alias("column_name"),
        *_CELL_KINDS,
        inferred_type.alias("inferred_type"),
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Compute each delivered file's ``status``, record counts and content digest in one pass.

    Only invalid files keep their ``file_text``, so the result is small enough to materialize.
    """
    text, body = col("file_text"), col("body")
    status = (
        when(text == "", "empty")
        .when(col("lines")[0] != ",".join(CSV_HEADER), "bad_header")
        .when(~text.endswith("\n"), "cut")
        .when(col("wrong_width") > 0, "bad_lines")
        .otherwise("ok")
    )
    malformed_lines = F.filter(body, lambda line: count_cells(line) != len(CSV_HEADER))
    return (
        files.withColumn("lines", split_lines(text))
        .withColumn(
            "body", F.filter("lines", lambda line, index: (index > 0) & (line != ""))
        )
        .withColumn("wrong_width", size(malformed_lines).cast("bigint"))
        .withColumn("status", status)
        .select(
            "file_id",
            "file_name",
            "arrived_at",
            "status",
            size(body).cast("bigint").alias("records"),
            "wrong_width",
            unhex(sha2(text, 256)).alias("digest"),
            when(col("status") != "ok", text).alias("file_text"),
        )
    )


def filter_invalid_files(inspected_files: DataFrame) -> DataFrame:
    """Return the inspected files to quarantine, with their full text and status."""
    invalid_files = inspected_files.filter(col("status") != "ok")
    return invalid_files.select(
        "file_id", "file_name", "arrived_at", "file_text", "status"
    )


def flag_duplicate_files(inspected_files: DataFrame) -> DataFrame:
    """Return inspection results, flagging files that duplicate an earlier file's name or content.

    The first file for each name or digest is found by aggregation and joined back on its unique
    id, which avoids join skew even if a third of all files share one name.
    """

    def find_first_files(candidates: DataFrame, key: str, flag_name: str) -> DataFrame:
        first_file_id = F.min(struct("arrived_at", "file_id"))["file_id"].alias(
            "file_id"
        )
        return (
            candidates.groupBy(key)
            .agg(first_file_id)
            .select("file_id", lit(True).alias(flag_name))
        )

    has_records = col("records") > 0
    return (
        inspected_files.join(
            find_first_files(inspected_files, "file_name", "new_name"),
            "file_id",
            "left",
        )
        .join(
            find_first_files(inspected_files.filter(has_records), "digest", "new_text"),
            "file_id",
            "left",
        )
        .select(
            "file_id",
            "status",
            "records",
            "wrong_width",
            col("new_name").isNull().alias("name_reused"),
            (has_records & col("new_text").isNull()).alias("resent"),
        )
    )


def _classify_cell(cell: Column) -> Column:
    missing, integer, decimal, text = _CELL_KINDS
    return (
        when(cell.isNull() | cell.isin(*MISSING_MARKERS, "NaN"), missing)
        .when(~cell.rlike(r"\A-?[0-9]+(?:\.[0-9]*)?\z"), text)
        .when(cell.contains("."), decimal)
        .otherwise(integer)
    )
