"""Streaming results are consistent across micro-batch boundaries, restarts and batch replay after a crash."""

import math

import pytest

from playtally.errors import StorageError
from playtally.plans import streams
from playtally.schemas import SALE_RECORD_SCHEMA
from playtally.sources.tables import stream_table
from playtally.streaming import totals
from playtally.streaming.job import append_to_folder
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    delete_last_checkpoint_commit,
    prediction,
    record,
    collect_sorted_rows,
    write_tables,
)
from tests.test_jobs_match_sql import SQL_BY_JOB

STREAM_JOBS = [job for job in SQL_BY_JOB if job.__module__ == streams.__name__]

# These jobs' output tables contain only the result columns and at most one extra partition column.
PLAIN_OUTPUT_JOBS = set(STREAM_JOBS) - {
    streams.live_view_stream,
    streams.stream_genre_cards,
    streams.stream_activity_periods,
}
STREAMING_INPUT_TABLES = ("sale_feed", "feed_files", "prediction_log")


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_result_matches_sql_after_crash_and_restart(spark, tmp_path, folder, job):
    tables = generate_edge_case_tables(seed=11)
    data_dir = write_tables(tmp_path / "data", game_history=tables["game_history"])

    write_tables(
        data_dir, **{name: tables[name][0::3] for name in STREAMING_INPUT_TABLES}
    )
    assert_matches_sql(job(spark, data_dir, folder.uri), SQL_BY_JOB[job], data_dir)
    write_tables(
        data_dir, **{name: tables[name][1::3] for name in STREAMING_INPUT_TABLES}
    )
    job(spark, data_dir, folder.uri)
    delete_last_checkpoint_commit((folder / "progress").uri)
    write_tables(
        data_dir, **{name: tables[name][2::3] for name in STREAMING_INPUT_TABLES}
    )
    result_df = job(spark, data_dir, folder.uri)
    assert_matches_sql(result_df, SQL_BY_JOB[job], data_dir)
    stored_df = spark.read.parquet((folder / "table").uri)
    if job in PLAIN_OUTPUT_JOBS:
        assert collect_sorted_rows(
            stored_df, *result_df.columns
        ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize("files_per_batch, batches", [(None, 1), (1, 3)])
def test_batch_processes_full_backlog_unless_file_limit_is_set(
    spark, awkward_dir, folder, files_per_batch, batches
):
    job = streams.stream_clean_append
    result_df = job(spark, awkward_dir, folder.uri, files_per_batch)
    assert_matches_sql(result_df, SQL_BY_JOB[job], awkward_dir)
    assert (
        sum(name.isdigit() for name in (folder / "progress/commits").names()) == batches
    )


def test_running_job_publishes_after_each_batch(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path / "data", sale_feed=[record(1)])
    job = totals.hourly_sales(stream_table(spark, data_dir, "sale_feed"), folder)
    query = job.start("0 seconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "records", "total_sales") == [(1, 1.0)]
        write_tables(data_dir, sale_feed=[record(2, global_sales=0.5)])
        query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "records", "total_sales") == [(2, 1.5)]
    finally:
        query.stop()


def test_late_record_merges_activity_periods_across_midnight(spark, tmp_path, folder):
    def ingest_and_get_periods(*times):
        records = [record(1, transaction_time=f"2025-03-{time}") for time in times]
        data_dir = write_tables(tmp_path / "data", sale_feed=records)
        periods_df = streams.stream_activity_periods(spark, data_dir, folder.uri)
        return collect_sorted_rows(periods_df, "records", "silent_seconds")

    assert ingest_and_get_periods("24 23:59:00", "25 00:01:00") == [(1, None), (1, 120)]
    assert ingest_and_get_periods("25 00:00:00") == [(3, None)]


def test_publisher_enters_top_ten_with_cumulative_total(spark, tmp_path, folder):
    def ingest_and_get_top_publisher(*records):
        data_dir = write_tables(tmp_path / "data", sale_feed=list(records))
        ranking_df = streams.stream_daily_top_publishers(spark, data_dir, folder.uri)
        assert ranking_df.count() == 10
        return collect_sorted_rows(
            ranking_df.filter("pos = 1"), "publisher", "total_sales"
        )

    initial_records = [
        record(n, publisher=f"Studio {n}", global_sales=float(n)) for n in range(1, 12)
    ]
    assert ingest_and_get_top_publisher(*initial_records) == [("Studio 11", 11.0)]
    assert ingest_and_get_top_publisher(
        record(12, publisher="Studio 1", global_sales=10.5)
    ) == [("Studio 1", 11.5)]
    assert ingest_and_get_top_publisher(record(13, transaction_time=None)) == [
        ("Studio 1", 11.5)
    ]


def test_late_record_rewrites_only_affected_partitions(spark, tmp_path, folder):
    def ingest_and_list_files(*days):
        records = [
            record(day, transaction_time=f"2025-03-{day} 10:00:00") for day in days
        ]
        data_dir = write_tables(tmp_path / "data", sale_feed=records)
        return set(
            streams.stream_daily_top_publishers(
                spark, data_dir, folder.uri
            ).inputFiles()
        )

    files_before = ingest_and_list_files(20, 21, 22, 23, 24)
    rewritten_partitions = {
        path.split("/")[-2] for path in ingest_and_list_files(20, 24) - files_before
    }
    assert rewritten_partitions == {"sale_day=2025-03-20", "sale_day=2025-03-24"}


def test_deduplication_distinguishes_same_value_in_different_columns(spark, tmp_path):
    records = [
        record(1, genre=None, publisher="x"),
        record(2, genre="x", publisher=None),
        record(3, genre="", publisher="x"),
        record(4, global_sales=0.0),
        record(5, global_sales=-0.0),
    ]
    assert (
        streams.stream_drop_resent(
            spark, write_tables(tmp_path, sale_feed=records)
        ).count()
        == 4
    )


def test_deduplication_handles_edge_cases_and_repeated_ids_across_restarts(
    spark, tmp_path, folder
):
    records = [
        record(1, **dict.fromkeys(SALE_RECORD_SCHEMA.names)),
        *(
            record(1, game_name=name)
            for name in (None, "", " ", "\u00e9", "e\u0301", "x" * 3000)
        ),
        *(
            record(2, global_sales=sales)
            for sales in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    job = streams.stream_drop_resent
    for batch_records in (records * 2, [], records[::-1]):
        data_dir = write_tables(tmp_path / "data", sale_feed=batch_records)
        result_df = job(spark, data_dir, folder.uri)
        assert result_df.count() == 8
    assert_matches_sql(result_df, SQL_BY_JOB[job], data_dir)


def test_alert_requires_min_row_count_and_miss_rate_above_ten_percent(spark, tmp_path):
    def create_hourly_predictions(hour, hits, misses):
        time = f"2025-03-03 {hour:02d}:00:00"
        predicted_values = [1.5] * hits + [3.0] * misses
        return [
            prediction(transaction_time=time, ai_prediction=value)
            for value in predicted_values
        ]

    predictions = (
        create_hourly_predictions(1, 0, 24)
        + create_hourly_predictions(2, 22, 3)
        + create_hourly_predictions(3, 27, 3)
    )
    windows_df = streams.stream_accuracy_alerts(
        spark, write_tables(tmp_path, prediction_log=predictions)
    )
    assert set(collect_sorted_rows(windows_df, "records", "alert")) == {
        (24, False),
        (25, True),
        (30, False),
    }


@pytest.mark.parametrize("left_over", ["table/_spark_metadata/0", "progress/commits/0"])
def test_rejects_orphaned_output_or_checkpoint(spark, awkward_dir, folder, left_over):
    (folder / left_over).write_bytes(b"v1")
    with pytest.raises(StorageError, match="only one is left"):
        append_to_folder(
            stream_table(spark, awkward_dir, "sale_feed"), folder
        ).catch_up()


def test_job_leaves_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    streams.stream_drop_resent(spark, empty_dir)
    assert spark.conf.getAll == original_conf
