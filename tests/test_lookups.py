"""Test that lookup joins return the same rows above and below their broadcast thresholds."""

from collections import Counter

import pytest

from playtally.operators import lookups
from playtally.plans import streams, streams_sql
from playtally.streaming import records
from tests.support import (
    assert_matches_sql,
    create_df,
    listing,
    get_physical_plan,
    record,
    collect_sorted_rows,
    write_tables,
)

KEYS = [7] * 100 + [None] * 50 + list(range(150))
LOOKUP_TABLE = {key: key * 10 for key in range(1, 120, 2)}
EXPECTED = Counter((n, key, LOOKUP_TABLE.get(key)) for n, key in enumerate(KEYS))


@pytest.fixture
def rows(spark):
    return create_df(spark, "id int, key int", list(enumerate(KEYS))).repartition(
        4, "id"
    )


@pytest.fixture
def table(spark):
    return create_df(spark, "key int, value int", list(LOOKUP_TABLE.items()))


@pytest.mark.parametrize("table_bytes, is_broadcast", [(1000, True), (2**40, False)])
def test_only_small_lookup_table_is_broadcast(rows, table, table_bytes, is_broadcast):
    joined = lookups.join_lookup(rows, table, "key", table_bytes)
    assert ("BroadcastExchange" in get_physical_plan(joined)) == is_broadcast
    assert Counter(collect_sorted_rows(joined, "id", "key", "value")) == EXPECTED


@pytest.mark.parametrize("most_keys", [1000, 10])
def test_large_lookup_join_preserves_rows_with_hot_cold_and_null_keys(
    rows, table, monkeypatch, most_keys
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", most_keys)
    joined = lookups.join_large_lookup(rows, table, "key")
    assert sorted(joined.columns) == ["id", "key", "value"]
    assert Counter(collect_sorted_rows(joined, "id", "key", "value")) == EXPECTED


def test_stream_is_encoded_when_labels_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    features = streams.stream_features(spark, awkward_dir)
    assert_matches_sql(features, streams_sql.RECORD_FEATURES, awkward_dir)


def test_small_batch_prunes_most_history_partitions(spark, tmp_path, monkeypatch):
    def spy_on_compare(batch, listings):
        calls.append((listings.count(), get_physical_plan(listings)))
        return original_compare(batch, listings)

    calls = []
    original_compare = records.compare_with_listings
    monkeypatch.setattr(records, "compare_with_listings", spy_on_compare)
    monkeypatch.setattr(lookups, "_ROWS_PER_BUCKET", 100)
    data_dir = write_tables(
        tmp_path,
        game_history=[listing(rank, global_sales=float(rank)) for rank in range(6000)],
        sale_feed=[record(n, game_rank=700 * n + 1) for n in range(10)],
    )
    changes = streams.stream_history_changes(spark, data_dir)
    assert_matches_sql(changes, streams_sql.LISTING_CHANGES, data_dir)
    [(n_listings, plan)] = calls
    assert n_listings < 1500 and "PartitionFilters: [bucket" in plan
