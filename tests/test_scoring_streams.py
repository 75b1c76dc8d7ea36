"""Tests for scoring the feed stream into the predictions table and reporting on that table during writes."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from playtally.deployment import Deployment
from playtally.errors import ModelNotFoundError, StorageError
from playtally.model.forest import SalesModel
from playtally.model.scoring import score_records
from playtally.operators import live
from playtally.operators.cleaning import get_complete_listings
from playtally.operators.feed import compute_segment_totals
from playtally.plans import replay, replay_sql, streams, streams_sql
from playtally.plans.shared_sql import HAS_MODEL_INPUTS
from playtally.schemas import INPUT_TABLE_SCHEMAS, PREDICTION_SCHEMA
from playtally.sources.csv_files import parse_feed_files
from playtally.sources.tables import read_table, stream_table
from playtally.storage.catalog import CatalogTable
from playtally.streaming.job import get_checkpoint_location
from playtally.streaming.records import clean_records_to_table
from playtally.streaming.scoring import score_to_console
from playtally.streaming.views import ReportWatcher
from tests.support import (
    assert_matches_sql,
    delete_last_checkpoint_commit,
    create_df,
    listing,
    prediction,
    record,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

LINEAGE_SCHEMA = "file_id bigint, run_no int, model_version int, ai_prediction double"


class FeedSimulator:
    """Simulate the feed by writing files of ten records to a streaming source directory."""

    def __init__(self, spark, path):
        self._spark, self._path = spark, path

    def deliver(self, file_id):
        write_tables(
            self._path, sale_feed=[record(file_id, line_no) for line_no in range(2, 12)]
        )
        return self.stream()

    def stream(self):
        return stream_table(self._spark, str(self._path), "sale_feed")


@pytest.fixture
def feed(spark, tmp_path):
    return FeedSimulator(spark, tmp_path / "data")


@pytest.fixture
def system(folder, saved_model):
    return replace(Deployment.under(folder), model=saved_model)


def test_stream_scoring_matches_batch_scoring(spark, learnable_dir, model, saved_model):
    table_df = streams.stream_score_to_table(
        spark, learnable_dir, model=saved_model.uri
    )
    scorable_sql = f"""SELECT game_name, platform, genre, global_sales AS real_sales, transaction_time
               FROM ({streams_sql.DELIVERED_RECORDS}) WHERE {HAS_MODEL_INPUTS}"""
    assert_matches_sql(table_df.drop("ai_prediction"), scorable_sql, learnable_dir)
    batch_df = score_records(
        parse_feed_files(read_table(spark, learnable_dir, "feed_files")), model
    )
    assert collect_sorted_rows(table_df) == collect_sorted_rows(
        batch_df, *PREDICTION_SCHEMA.names
    )


@pytest.mark.parametrize(
    "job", [streams.stream_score_to_table, streams.stream_score_to_console]
)
def test_stream_scoring_raises_without_model(spark, learnable_dir, folder, job):
    with pytest.raises(ModelNotFoundError):
        job(spark, learnable_dir, model=folder.uri)


def test_console_sink_prints_100_untruncated_rows_and_emits_all_rows(
    spark, tmp_path, saved_model, folder, capsys
):
    title = "A long title " * 30
    records = [record(n, game_name=title, global_sales=None) for n in range(130)]
    data_dir = write_tables(tmp_path, sale_feed=[*records, record(130, genre=None)])
    output_df = streams.stream_score_to_console(
        spark, data_dir, folder.uri, saved_model.uri
    )
    assert capsys.readouterr().out.count(title) == 100
    assert output_df.columns == ["game_name", "real", "ai_tahmin", "transaction_time"]
    assert (
        output_df.filter("real IS NULL AND ai_tahmin IS NOT NULL").count()
        == output_df.count()
        == 130
    )
    assert spark.read.parquet((folder / "table").uri).count() == 130


def test_console_sink_does_not_store_rows_by_default(feed, saved_model, folder, capsys):
    for file_id in (1, 2):
        score_to_console(feed.deliver(file_id), saved_model, folder).catch_up()
        assert capsys.readouterr().out.count("Paper Regatta") == 10
    assert folder.names() == ["progress"]


def test_reset_rebuilds_clean_records_table_without_duplicates(feed, folder):
    table = CatalogTable(folder / "records", schema=INPUT_TABLE_SCHEMAS["sale_feed"])
    clean_records_to_table(feed.deliver(1), table, folder / "progress").catch_up()
    rebuild_job = clean_records_to_table(
        feed.deliver(2), table, folder / "progress", reset=True
    )
    totals_df = compute_segment_totals(rebuild_job.catch_up())
    assert collect_sorted_rows(totals_df) == [
        ("Tactics", "Orb", 20, 2, 0, 20.0, "2025-03-24 10:00:00")
    ]


def test_records_are_scored_exactly_once_across_restarts(spark, folder, feed, model):
    deployment = Deployment.under(folder, StructType.fromDDL(LINEAGE_SCHEMA))
    model.save(deployment.model)
    deployment.score(feed.deliver(1)).catch_up()
    delete_last_checkpoint_commit(
        get_checkpoint_location(deployment.table, deployment.progress).uri
    )

    new_history_df = create_df(spark, "game_history", [listing(1, global_sales=40.0)])
    SalesModel.fit(get_complete_listings(new_history_df)).save(deployment.model)
    deployment.score(feed.deliver(2)).catch_up()
    table_df = deployment.score(feed.stream()).catch_up()
    lineage = collect_sorted_rows(
        table_df, "file_id", "run_no", "model_version", table_df.ai_prediction == 40
    )
    assert lineage == [(1, 1, 1, False)] * 10 + [(2, 2, 2, True)] * 10


def test_reset_rebuilds_predictions_table_from_full_feed(folder, feed, saved_model):
    deployment = replace(
        Deployment.under(folder, StructType.fromDDL(LINEAGE_SCHEMA)), model=saved_model
    )
    deployment.score(feed.deliver(1)).catch_up()
    table_df = deployment.score(feed.deliver(2), reset=True).catch_up()
    assert (
        collect_sorted_rows(table_df, "file_id", "run_no")
        == [(1, 1)] * 10 + [(2, 1)] * 10
    )


def test_reports_read_only_committed_data_during_writes(spark, system, feed, folder):
    with ReportWatcher(system.table, folder / "view", seconds=0) as watcher:
        assert next(iter(watcher)).isEmpty()
        query = system.score(feed.deliver(1)).start("0 seconds")
        try:
            query.processAllAvailable()
            uncommitted_df = create_df(spark, PREDICTION_SCHEMA, [prediction()])
            uncommitted_df.write.mode("append").parquet(
                system.table.create_if_absent().uri
            )
            report_df = watcher.report(catch_up=True)
            assert (
                report_df.first().total_rows == system.report().first().total_rows == 10
            )
            feed.deliver(2)
            query.processAllAvailable()
            report_df = watcher.report(catch_up=True)
            assert collect_sorted_rows(report_df, "pos", "total_rows") == [
                (pos, 20) for pos in range(20)
            ]
        finally:
            query.stop()


def test_watcher_matches_full_table_report_and_reuses_query_until_reset(
    spark, system, feed, folder
):
    run_ids = []
    with ReportWatcher(system.table, folder / "view", seconds=0) as watcher:
        for file_id in (1, 2, 3):
            system.score(feed.deliver(file_id), reset=file_id == 3).catch_up()
            assert collect_sorted_rows(
                watcher.report(catch_up=True)
            ) == collect_sorted_rows(system.report())
            run_ids += [query.runId for query in spark.streams.active]
    assert len(run_ids) == 3 and run_ids[0] == run_ids[1] != run_ids[2]
    assert not spark.streams.active


def test_stream_rejects_table_with_batch_written_rows(spark, system, feed):
    system.table.append(create_df(spark, PREDICTION_SCHEMA, [prediction()]))
    with pytest.raises(StorageError, match="not both"):
        system.score(feed.deliver(1))


def test_end_to_end_report_matches_stages_run_separately(spark, learnable_dir, model):
    view_df = streams.train_stream_report_end_to_end(spark, learnable_dir)
    scored_df = score_records(read_table(spark, learnable_dir, "sale_feed"), model)
    sort_columns = ("transaction_time", *live.TIE_BREAK_COLUMNS)
    sorted_rows = collect_sorted_rows(scored_df, *sort_columns)
    assert [
        row[1:] for row in collect_sorted_rows(view_df, "pos", *sort_columns)
    ] == sorted_rows[-25:]
    assert set(collect_sorted_rows(view_df, "total_rows", "newest_time")) == {
        (len(sorted_rows), sorted_rows[-1][0])
    }


def test_backfill_scores_all_complete_listings(spark, learnable_dir):
    report_df = replay.replay_backfill_predictions(spark, learnable_dir)
    totals_sql = (
        f"SELECT count(*), max(transaction_time) FROM ({replay_sql.SHUFFLED_CHUNKS})"
    )
    assert (
        collect_sorted_rows(report_df, "total_rows", "newest_time")
        == fetch_sql_rows(totals_sql, learnable_dir) * 25
    )
    assert report_df.filter("within_tolerance").count() >= 20
