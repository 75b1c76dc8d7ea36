"""Test auditing and reconciling the predictions table against the feed."""

import random
from datetime import datetime, timedelta

import pytest

from playtally.model.scoring import score_records
from playtally.operators import delivery
from playtally.plans import predictions, predictions_sql
from playtally.plans.shared_sql import FEED
from playtally.sources.tables import read_table
from playtally.storage.tables import read_published
from tests.support import (
    assert_matches_sql,
    prediction,
    record,
    collect_sorted_rows,
    get_shuffle_metrics,
    write_tables,
)

BASE_TIME = datetime(2025, 3, 24, 10)


def compute_backlog(spark, data_dir, arrivals, scoring_events):
    """Compute the hourly backlog from ``(file_id, line_no, seconds after BASE_TIME)`` rows."""

    def to_timestamp(seconds):
        return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)

    data_dir = write_tables(
        data_dir,
        sale_feed=[
            record(file, line, arrived_at=to_timestamp(offset))
            for file, line, offset in arrivals
        ],
        scored_feed=[
            prediction(file_id=file, line_no=line, scored_at=to_timestamp(offset))
            for file, line, offset in scoring_events
        ],
    )
    return predictions.scoring_backlog_by_hour(spark, data_dir)


def test_reconcile_keeps_earliest_predictions_and_backfills_missing_ones(
    spark, learnable_dir, model, saved_model, folder
):
    first_run, second_run = (
        predictions.prediction_table_reconcile(
            spark, learnable_dir, folder.uri, saved_model.uri
        )
        for _ in range(2)
    )
    assert (
        collect_sorted_rows(first_run)
        == collect_sorted_rows(second_run)
        == collect_sorted_rows(read_published(folder / "table"))
    )
    assert_matches_sql(
        second_run.drop("ai_prediction"),
        predictions_sql.RECONCILED_PREDICTIONS,
        learnable_dir,
    )

    scored_df = score_records(read_table(spark, learnable_dir, "sale_feed"), model)
    recomputed = {
        (row.file_id, row.line_no): row.ai_prediction for row in scored_df.collect()
    }
    rows = second_run.collect()
    assert {row.kept_prediction is None for row in rows} == {True, False}
    for row in rows:
        existing = row.kept_prediction
        assert row.ai_prediction == (
            recomputed[row.file_id, row.line_no] if existing is None else existing
        )

    unmatched_sql = f"""WITH {FEED} SELECT file_id, line_no, scored_at
                 FROM scored_feed ANTI JOIN scorable USING (file_id, line_no)"""
    quarantine_df = read_published(folder / "quarantine")
    assert_matches_sql(
        quarantine_df.select("file_id", "line_no", "scored_at"),
        unmatched_sql,
        learnable_dir,
    )


def test_backlog_carries_into_next_hour_unless_cleared_on_boundary(spark, tmp_path):
    def to_timestamp(minutes):
        return datetime(2025, 3, 30, 1) + timedelta(minutes=minutes)

    intervals = [(50, 60), (55, 60), (70, 70), (110, 121), (115, 121), (130, 125)]
    data_dir = write_tables(
        tmp_path,
        sale_feed=[
            record(n, arrived_at=to_timestamp(start))
            for n, (start, _) in enumerate(intervals)
        ],
        scored_feed=[
            prediction(file_id=n, line_no=2, scored_at=to_timestamp(end))
            for n, (_, end) in enumerate(intervals)
        ],
    )
    backlog_df = predictions.scoring_backlog_by_hour(spark, data_dir)
    assert collect_sorted_rows(
        backlog_df, "hour_start", "records", "max_wait", "peak_backlog"
    ) == [
        (to_timestamp(0), 2, 600.0, 2),
        (to_timestamp(60), 3, 660.0, 2),
        (to_timestamp(120), 1, 0.0, 2),
    ]


def test_backlog_handles_null_keys_duplicate_ids_and_unmatched_rows(spark, tmp_path):
    null_keys = [(None, 2, 0), (1, None, 0), (None, None, 0)]
    arrivals = [
        (1, 2, 0),
        (1, 2, 0),
        (1, 2, 4),
        (1, 3, 0),
        (1, -1, 1),
        (2, 2**31 - 1, 2),
    ]
    scoring_events = [
        (1, 2, 9),
        (1, 2, 8),
        (1, 2, None),
        (1, 4, 3),
        (1, -1, None),
        (2, 2**31 - 1, 7),
    ]
    backlog_df = compute_backlog(
        spark, tmp_path, arrivals + null_keys, scoring_events + null_keys
    )
    assert collect_sorted_rows(backlog_df) == [(BASE_TIME, 5, 2, 5.0, 8.0, 4)]


def test_backlog_excludes_records_with_null_arrival_time(spark, tmp_path):
    backlog_df = compute_backlog(
        spark, tmp_path, [(1, 2, 0), (1, 3, None)], [(1, 2, 3), (1, 3, 9)]
    )
    assert collect_sorted_rows(backlog_df, "hour_start", "records", "max_wait") == [
        (BASE_TIME, 1, 3.0)
    ]


def test_backlog_timestamp_shuffle_excludes_wait_times(spark, tmp_path):
    rng = random.Random(1)
    arrivals = [(n, 2, rng.uniform(0, 3600)) for n in range(5000)]
    scoring_events = [
        (file, line, offset + rng.uniform(0, 9)) for file, line, offset in arrivals
    ]
    shuffle_rows, shuffle_bytes = get_shuffle_metrics(
        compute_backlog(spark, tmp_path, arrivals, scoring_events), "time"
    )
    assert shuffle_bytes < 20 * shuffle_rows


def test_records_from_same_file_are_preaggregated_before_timestamp_shuffle(
    spark, tmp_path
):
    arrivals = [(file, line, 10 * file) for file in range(20) for line in range(2, 32)]
    scoring_events = [(file, line, offset + 3) for file, line, offset in arrivals]
    shuffle_rows, _ = get_shuffle_metrics(
        compute_backlog(spark, tmp_path, arrivals, scoring_events), "time"
    )
    assert 0 < shuffle_rows <= 3 * 20


@pytest.mark.parametrize("busy_files", [1, 2])
def test_hot_key_predictions_are_deduplicated_before_matching_arrivals(
    spark, tmp_path, monkeypatch, busy_files
):
    monkeypatch.setattr(delivery, "_BLOCK_LINES", 4)
    monkeypatch.setattr(delivery, "_MAX_BUSY_FILES", busy_files)
    arrivals = [(1, 3, 0), (1, 4, 0), (2, 2, 0), (3, 2, 0)]
    scoring_events = (
        [(1, 3, 1002 - n) for n in range(1000)]
        + [(2, 2, 6)] * 10
        + [(1, 4, 1), (3, 2, 2)]
    )
    backlog_df = compute_backlog(spark, tmp_path, arrivals, scoring_events)
    assert 0 < get_shuffle_metrics(backlog_df, "file_id")[0] < 50
    assert backlog_df.collect() == [(BASE_TIME, 4, 1, 3.0, 6.0, 4)]
