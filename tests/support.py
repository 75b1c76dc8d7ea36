"""Helpers for building small test tables and comparing results. All rows are synthetic."""

import math
import uuid
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.schemas import INPUT_TABLE_SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

_DEFAULT_GAME = {"game_name": "Paper Regatta", "platform": "Orb", "genre": "Tactics"}


def listing(game_rank, **overrides):
    """Build a complete ``game_history`` row, with optional column overrides."""
    defaults = {
        **_DEFAULT_GAME,
        "release_year": "2006",
        "publisher": "Fern Works",
        "global_sales": 1.0,
    }
    return {"game_rank": game_rank, **defaults, **overrides}


def record(file_id, line_no=2, **overrides):
    """Build a complete ``sale_feed`` row, with optional column overrides."""
    metadata = {
        "file_id": file_id,
        "line_no": line_no,
        "arrived_at": datetime(2025, 3, 24, 10),
    }
    defaults = listing(1, release_year=2006, transaction_time="2025-03-24 10:00:00")
    return {**metadata, **defaults, **overrides}


def prediction(**overrides):
    """Build a complete ``prediction_log`` row, with optional column overrides."""
    defaults = {
        "real_sales": 1.0,
        "ai_prediction": 1.5,
        "transaction_time": "2025-03-03 10:00:00",
    }
    return {**_DEFAULT_GAME, **defaults, **overrides}


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. ``schema`` is an input table name, DDL or StructType."""
    if isinstance(schema, str):
        schema = INPUT_TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(data_dir, files=1, **tables):
    """Append rows to the named tables as new Parquet files and return the data directory."""
    for name, rows in tables.items():
        table_path = Path(data_dir) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            arrow_table = _to_arrow_table(INPUT_TABLE_SCHEMAS[name], rows[part::files])
            # Write to a hidden file, then rename, so a running stream never reads a partial file.
            pq.write_table(arrow_table, table_path / ".partial")
            (table_path / ".partial").rename(table_path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        table_path = Path(data_dir) / f"{name}.parquet"
        if table_path.exists():
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted)
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        columns = [row[:2] for row in connection.execute(f"DESCRIBE {sql}").fetchall()]
        expected = connection.execute(sql).fetchall()
    assert [
        (name, _DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes
    ] == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_valid_predictions(rows, labels):
    """Assert that predictions (last column) are in the label range and depend only on the other columns."""
    assert rows
    assert all(min(labels) <= row[-1] <= max(labels) for row in rows)
    assert len(set(rows)) == len({row[:-1] for row in rows})


def delete_last_checkpoint_commit(checkpoint_uri):
    """Delete the latest checkpoint commit to simulate a crash just after a batch was written."""
    commits_dir = Path(checkpoint_uri.removeprefix("file:")) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_physical_plan(df):
    """Return the formatted physical plan, with scan filters and columns untruncated."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def get_shuffle_metrics(df, column):
    """Run the query and return the rows and bytes written by shuffles whose first key is ``column``."""
    df.collect()
    shuffle_rows = shuffle_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.simpleString(10).startswith(f"Exchange hashpartitioning({column}#"):
            shuffle_rows += node.metrics().apply("shuffleRecordsWritten").value()
            shuffle_bytes += node.metrics().apply("shuffleBytesWritten").value()
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
    return shuffle_rows, shuffle_bytes


def _to_arrow_table(schema, rows):
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    return [
        (v is not None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row
    ]
