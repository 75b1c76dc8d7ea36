"""Shared corpus helpers for word splitting, deduplication by key and filtering joins."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from playtally.sources.tables import require_exists
from playtally.storage.folders import Location, materialize

MAX_BROADCAST_ROWS = 1_000_000

# These characters, plus space and line feed, are the ASCII whitespace that delimits words.
_CONTROL_WHITESPACE = "\t\x0b\x0c\r"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    location = require_exists(
        Location(spark, f"{data_dir}/{name}.parquet"), f"Table {name}"
    )
    return spark.read.parquet(location.uri)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    # Searching for and splitting on a single literal character avoids the regex engine.
    single_line = replace(text, lit("\n"), lit(" "))
    tokens = when(_has_control_whitespace(text), split(text, r"\s")).otherwise(
        split(single_line, " ")
    )
    return array_remove(tokens, "")


def normalize_whitespace(line: Column) -> Column:
    """Replace each ASCII whitespace character with a space. Assumes ``line`` has no line feeds."""
    return when(
        _has_control_whitespace(line), regexp_replace(line, r"\s", " ")
    ).otherwise(line)


def _has_control_whitespace(text: Column) -> Column:
    return reduce(operator.or_, map(text.contains, _CONTROL_WHITESPACE))


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    # Whitespace sorts before "!", so checking the first byte usually suffices and avoids decoding.
    return (text >= "!") | text.rlike(r"\S")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", prefer: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop null keys and keep the row with the greatest ``prefer`` values for each ``key``.

    The duplicate check reads only the key column; a table with unique keys is not shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    key_counts = non_null_df.groupBy(key).agg(count("*").alias("copies"))
    if key_counts.agg(F.max("copies")).first()[0] in (None, 1):
        return non_null_df
    preferred_row = max_by(struct("*"), struct(*prefer))
    return (
        non_null_df.groupBy(key).agg(preferred_row.alias("winner")).select("winner.*")
    )


def broadcast_if_small_count(table: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if the table's count of fixed-width entries, ``n_values``, is small."""
    return broadcast(table) if n_values <= MAX_BROADCAST_ROWS else table


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving the input schema."""
    ids = materialize(excluded_docs.select("doc_id"))
    return docs.join(
        broadcast_if_small_count(ids, ids.count()), "doc_id", "left_anti"
    ).to(docs.schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
