"""Tests for the distributed ranking, row indexing and median operators, using plain Python as a reference."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, spark_partition_id

from playtally.operators import ordering
from tests.support import create_df, collect_sorted_rows

_random = random.Random(3)

# Skewed data: half of the rows share one key, values repeat, and some keys and values are null.
ROWS = [
    (n, _random.choice(["hot", "hot", "hot", "a", "b", None]), value)
    for n, value in enumerate(
        _random.choices([*range(-200, 900), *[None] * 60], k=3000)
    )
] + [(3000, "tiny", 5), (3001, "tiny", None), (3002, "blank", None)]


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(spark, "id int, name string, value int", ROWS).repartition(5, "id")


def get_sorted_groups():
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (row[2] is None, row[2] or 0, row[0])):
        groups[row[1]].append(row)
    return groups


def test_top_n_per_group(rows):
    top_df = ordering.top_n_per_group(
        rows, ["name"], [asc_nulls_last("value"), "id"], 7
    )
    expected = {
        (*row, pos)
        for group in get_sorted_groups().values()
        for pos, row in enumerate(group[:7], 1)
    }
    assert Counter(collect_sorted_rows(top_df)) == Counter(expected)


@pytest.mark.parametrize("shortlisted_groups, most_rows", [(1000, 150), (1, 1700)])
def test_prefilter_reduces_row_count_and_retains_top_n(
    rows, monkeypatch, shortlisted_groups, most_rows
):
    monkeypatch.setattr(ordering, "MAX_SHORTLISTED_GROUPS", shortlisted_groups)
    candidates = collect_sorted_rows(
        ordering.prefilter_top_n(rows, "name", "value", 20)
    )
    assert len(set(candidates)) == len(candidates) <= most_rows
    assert set(candidates) >= {
        row for group in get_sorted_groups().values() for row in group[:20]
    }


def test_greatest_per_key_ranks_null_lowest(rows):
    greatest_df = ordering.greatest_per_key(rows, ["name"], ["value", "id"])
    expected = [
        max(group, key=lambda row: (row[2] is not None, row[2] or 0, row[0]))
        for group in get_sorted_groups().values()
    ]
    assert Counter(collect_sorted_rows(greatest_df)) == Counter(expected)


def test_row_index_follows_global_sort_order(rows):
    expected = sorted(ROWS, key=lambda row: (row[2] is not None, row[2] or 0, -row[0]))
    indexed_df = ordering.with_row_index(rows, ["value", desc("id")])
    assert collect_sorted_rows(indexed_df, "pos", "id") == [
        (pos, row[0]) for pos, row in enumerate(expected)
    ]


def test_row_index_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(lit("same").alias("name"))
    row_partitions = collect_sorted_rows(
        ordering.with_row_index(duplicates_df, ["name"]), "pos", spark_partition_id()
    )
    assert [pos for pos, _ in row_partitions] == list(range(4000))
    assert max(Counter(partition for _, partition in row_partitions).values()) <= 1000


def test_trailing_windows_span_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_WINDOW_BLOCK_ROWS", 30)
    df = spark.range(200).select(col("id").alias("pos"))
    sums_df = ordering.with_trailing_window(df, 25, {"total": F.sum("pos")})
    assert collect_sorted_rows(sums_df) == [
        (pos, sum(range(max(0, pos - 24), pos + 1))) for pos in range(200)
    ]


def test_lower_median_applies_weights_and_ignores_nulls(rows):
    medians_df = ordering.lower_median(
        rows.withColumn("n", col("id") % 3 + 1), "name", "value", "n"
    )
    values_by_group = defaultdict(list)
    for row_id, name, value in ROWS:
        if value is not None:
            values_by_group[name] += [value] * (row_id % 3 + 1)
    expected = {
        name: statistics.median_low(group) for name, group in values_by_group.items()
    }
    assert dict(collect_sorted_rows(medians_df)) == expected
