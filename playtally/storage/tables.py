"""Parquet output tables, published atomically so readers never see partial writes."""

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playtally.errors import InputNotFoundError
from playtally.storage.commits import VersionedFolder
from playtally.storage.folders import Location, resolve_job_folder


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns)


def create_small_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and a few result rows, such as model scores."""
    schema = StructType.fromDDL(schema_ddl)
    values = {name: [row[name] for row in rows] for name in schema.names}
    return (
        spark.createDataFrame(pa.table(values), schema)
        if rows
        else create_empty_df(spark, schema)
    )


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    Unlike the checkpoint written by ``materialize``, these files are compressed, which suits wide
    rows.
    """
    spark = rows.sparkSession
    folder = resolve_job_folder(spark)
    rows.write.parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def get_namespace(root: Location) -> str:
    """Return the catalog namespace for an output folder."""
    return f"playtally_{hashlib.sha256(root.uri.encode()).hexdigest()[:12]}"


def location_clause(folder: Location) -> str:
    """Build the SQL ``LOCATION`` clause for a table or namespace stored in ``folder``."""
    escaped_uri = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_uri}'"


def get_published_table_name(root: Location) -> str:
    """Return the qualified catalog name of the table published at ``root``."""
    return f"{get_namespace(root)}.published"


def publish(rows: DataFrame, root: Location) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``root`` and read them back.

    Each version is a plain Parquet folder. The view named by ``get_published_table_name`` switches
    to it only after the commit, so readers see either the old or the new version, never a mix.
    """
    spark = root.spark
    with VersionedFolder(root).commit() as folder:
        rows.write.parquet(folder.uri)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {get_namespace(root)} {location_clause(root)}"
    )
    source = f"parquet.`{folder.uri.replace('`', '``')}`"
    spark.sql(
        f"CREATE OR REPLACE VIEW {get_published_table_name(root)} AS SELECT * FROM {source}"
    )
    return spark.read.schema(rows.schema).parquet(folder.uri)


def read_published(root: Location) -> DataFrame:
    """Read the latest published version of the table at ``root``."""
    latest_commit = VersionedFolder(root).newest()
    if latest_commit is None:
        raise InputNotFoundError(f"No table has been published at {root.uri}.")
    return root.spark.read.parquet((root / latest_commit.name).uri)
