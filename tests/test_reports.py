"""Tests for the batch jobs' published outputs, parameters and approximate aggregations."""

import bisect
import math
import random
from collections import defaultdict

import pytest

from playtally.operators import market, replay
from playtally.operators.cleaning import get_complete_listings
from playtally.operators.live import build_chart_series, build_live_view
from playtally.operators.reconcile import deduplicate_with_counts, upsert_feed
from playtally.plans import feed, feed_sql, history, market_sql, predictions, replay_sql
from playtally.plans.market import genre_selection, history_report
from playtally.plans.replay import replay_sample
from playtally.plans.shared_sql import FEED
from playtally.schemas import PREDICTION_SCHEMA
from playtally.sources.tables import read_table
from playtally.storage.tables import read_published
from tests.support import (
    assert_matches_sql,
    create_df,
    listing,
    prediction,
    record,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)


def test_market_report_publishes_all_four_tables(spark, awkward_dir, folder):
    history_report(spark, awkward_dir, folder.uri)
    sql_by_table = {
        "cards": market_sql.KPI_CARDS,
        "yearly_sales": market_sql.YEARLY_SALES,
        "top_publishers": market_sql.TOP_PUBLISHERS,
        "first_rows": market_sql.FIRST_ROWS,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(read_published(folder / name), sql, awkward_dir)


def test_missing_inputs_produce_empty_reports(spark, tmp_path):
    assert collect_sorted_rows(history_report(spark, str(tmp_path))) == [
        (True, "Tümü", 0, 0.0, None, None)
    ]
    assert predictions.live_report(spark, str(tmp_path)).isEmpty()


def test_report_page_breaks_ties_by_smallest_year_platform_and_publisher(spark):
    listings = [
        listing(4, release_year="2001", platform="b", publisher="b", global_sales=0.1),
        listing(3, release_year="2001", platform="b", publisher="b", global_sales=0.2),
        listing(2, release_year="2000", platform="a", publisher="a", global_sales=0.3),
        listing(
            1, release_year="TBA", platform="a", publisher=None, global_sales=1233.9
        ),
        listing(0, genre="Kart", global_sales=50.0),
    ]
    page = market.build_report_page(
        create_df(spark, "game_history", listings), "Tactics"
    )
    assert collect_sorted_rows(page.cards) == [
        ("Tactics", False, "4", "$1,234M", 2000, "a")
    ]
    assert list(map(tuple, page.yearly_sales.collect())) == [(2000, 0.3), (2001, 0.3)]
    assert [row.publisher for row in page.top_publishers.collect()] == ["a", "b"]
    assert [row.game_rank for row in page.first_rows.collect()] == [1, 2, 3, 4]


def test_selects_all_listings_without_genre_filter(spark, awkward_dir):
    total_count = read_table(spark, awkward_dir, "game_history").count()
    assert genre_selection(spark, awkward_dir, None).count() == total_count
    assert genre_selection(spark, awkward_dir, "Opera").isEmpty()


def test_history_is_split_into_clean_and_rejected_rows(spark, awkward_dir, folder):
    history.history_clean(spark, awkward_dir, (folder / "clean").uri)
    history.history_rejects(spark, awkward_dir, (folder / "rejects").uri)
    clean_df = read_published(folder / "clean")
    rejected_df = read_published(folder / "rejects")
    ranks = collect_sorted_rows(
        read_table(spark, awkward_dir, "game_history"), "game_rank"
    )
    assert (
        sorted(
            collect_sorted_rows(clean_df, "game_rank")
            + collect_sorted_rows(rejected_df, "game_rank")
        )
        == ranks
    )
    assert collect_sorted_rows(get_complete_listings(clean_df)) == collect_sorted_rows(
        clean_df
    )


def test_feed_upsert_is_idempotent(spark, awkward_dir, folder):
    history.history_merge_feed(spark, awkward_dir, folder.uri)
    merged_df = read_published(folder)
    remerged_df = upsert_feed(merged_df, read_table(spark, awkward_dir, "sale_feed"))
    assert collect_sorted_rows(remerged_df.drop("action")) == collect_sorted_rows(
        merged_df
    )


def test_repaired_table_is_compacted_and_deduplicated(spark, awkward_dir, folder):
    counts_df = predictions.prediction_table_repair(spark, awkward_dir, folder.uri)
    repaired_df = read_published(folder)
    assert len(repaired_df.inputFiles()) == 1
    assert collect_sorted_rows(repaired_df) == collect_sorted_rows(
        counts_df, *PREDICTION_SCHEMA.names
    )
    assert deduplicate_with_counts(repaired_df).filter("copies > 1").isEmpty()


def test_repair_counts_duplicates_with_edge_case_values(spark, tmp_path, folder):
    null_fields = {"game_name": None, "transaction_time": None}
    log_rows = [
        prediction(**null_fields, real_sales=sales)
        for sales in (None, math.nan, math.inf, 0.0, -0.0)
    ]
    log_rows += [prediction(game_name=name) for name in ("", "", " ")]
    data_dir = write_tables(tmp_path / "data", files=2, prediction_log=log_rows)
    counts_df = predictions.prediction_table_repair(spark, data_dir, folder.uri)
    assert collect_sorted_rows(counts_df, "game_name", "real_sales", "copies") == [
        (None, None, 3),
        (None, 0.0, 2),
        ("", 1.0, 2),
        (" ", 1.0, 1),
    ]
    assert collect_sorted_rows(read_published(folder)) == collect_sorted_rows(
        counts_df, *PREDICTION_SCHEMA.names
    )


def test_invalid_files_are_quarantined_in_full(spark, awkward_dir, folder):
    feed.feed_file_validation(spark, awkward_dir, folder.uri)
    invalid_files_sql = f"""SELECT feed_files.*, status FROM feed_files
                 JOIN ({feed_sql.FILE_VALIDATION_RESULTS}) USING (file_id) WHERE status <> 'ok'"""
    assert_matches_sql(read_published(folder), invalid_files_sql, awkward_dir)


def test_live_view_fills_remaining_slots_with_null_timestamp_rows(spark):
    null_time_rows = [
        prediction(game_name=f"Game {n:02d}", transaction_time=None) for n in range(30)
    ]
    view_df = build_live_view(
        create_df(
            spark, PREDICTION_SCHEMA, [prediction(), *null_time_rows]
        ).repartition(3)
    )
    names = [name for _, name in collect_sorted_rows(view_df, "pos", "game_name")]
    assert names == [f"Game {n:02d}" for n in range(6, 30)] + ["Paper Regatta"]


def test_chart_falls_back_to_row_position_without_time_column(spark):
    no_time_df = create_df(spark, PREDICTION_SCHEMA, [prediction()]).drop(
        "transaction_time"
    )
    assert collect_sorted_rows(build_chart_series(no_time_df)) == [
        (0, "predicted", None, 1.5),
        (0, "real", None, 1.0),
    ]


def test_samples_stay_exact_when_candidate_cutoff_is_too_strict(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(replay, "_CANDIDATES_PER_PLACE", 1)
    assert_matches_sql(
        replay_sample(spark, awkward_dir), replay_sql.SAMPLES, awkward_dir
    )


@pytest.fixture(scope="module")
def varied_feed():
    return [
        record(n, game_rank=n * 31, publisher=f"Studio {n % 9000}")
        for n in range(40_000)
    ]


def test_approx_distinct_counts_are_within_tolerance(
    spark, awkward_dir, tmp_path, varied_feed
):
    exact_counts_sql = f"""WITH {FEED} SELECT arrival_day, genre, count(*), count(DISTINCT game_rank),
                count(DISTINCT publisher) FROM scorable GROUP BY ALL ORDER BY ALL"""
    for data_dir in (awkward_dir, write_tables(tmp_path, sale_feed=varied_feed)):
        approx_counts = collect_sorted_rows(feed.approx_distinct_games(spark, data_dir))
        for actual, expected in zip(
            approx_counts, fetch_sql_rows(exact_counts_sql, data_dir), strict=True
        ):
            assert actual[:3] == expected[:3]
            assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_duplicates_do_not_change_distinct_counts(spark, tmp_path, varied_feed):
    def append_feed_and_count_distinct(files):
        data_dir = write_tables(tmp_path, files, sale_feed=varied_feed)
        return collect_sorted_rows(
            feed.approx_distinct_games(spark, data_dir), "games", "publishers"
        )

    assert append_feed_and_count_distinct(files=1) == append_feed_and_count_distinct(
        files=3
    )


def test_approx_error_quantiles_are_observed_values_within_rank_tolerance(
    spark, tmp_path
):
    rng = random.Random(5)
    log_rows = [
        prediction(genre=genre, real_sales=0.0, ai_prediction=rng.expovariate(1))
        for genre in ["Tactics"] * 30_000 + ["Kart"] * 7 + [""]
    ]
    errors_by_genre = defaultdict(list)
    for row in sorted(log_rows, key=lambda row: row["ai_prediction"]):
        errors_by_genre[row["genre"]].append(row["ai_prediction"])
    invalid_rows = [
        prediction(real_sales=None),
        prediction(genre="Opera", real_sales=float("nan")),
    ]
    data_dir = write_tables(tmp_path, files=4, prediction_log=log_rows + invalid_rows)

    quantiles = collect_sorted_rows(predictions.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (g, p) for g in sorted(errors_by_genre) for p in (50, 90, 99)
    ]
    for genre, percentile, n_records, error in quantiles:
        assert (
            n_records == len(errors_by_genre[genre]) and error in errors_by_genre[genre]
        )
        rank = bisect.bisect(errors_by_genre[genre], error)
        assert abs(rank - n_records * percentile / 100) <= 0.001 * n_records + 1
