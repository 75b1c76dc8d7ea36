"""Tests for query plan properties that only matter at scale, so other tests would miss regressions."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from playtally.model.forest import SalesModel
from playtally.model.scoring import score_records
from playtally.operators.cleaning import get_complete_listings
from playtally.operators.reconcile import upsert_feed
from playtally.plans import feed, history, market, predictions
from playtally.schemas import (
    MODEL_INPUTS,
    PREDICTION_SCHEMA,
    SALE_RECORD_SCHEMA,
    TRAINING_COLUMNS,
)
from playtally.sources import tables
from playtally.sources.csv_files import parse_feed_files
from playtally.sources.tables import read_table, stream_table
from playtally.streaming.job import append_to_folder
from playtally.streaming.records import deduplicate_records
from tests.support import get_physical_plan, record, write_tables

REPORTS = [
    market.sales_by_year,
    market.top_publishers,
    market.top_titles,
    market.detail_first_rows,
    market.publisher_scorecards,
    history.history_csv_column_types,
    predictions.rolling_error,
    predictions.worst_predicted_games,
    predictions.prediction_calibration,
    feed.feed_arrival_quality,
]


def get_pushed_filters(df):
    return " ".join(re.findall(r"PushedFilters: (.*)", get_physical_plan(df)))


def get_scanned_columns(df):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", schema))


def test_not_null_filters_are_pushed_down(spark, awkward_dir):
    filters = get_pushed_filters(
        get_complete_listings(read_table(spark, awkward_dir, "game_history"))
    )
    assert all(f"IsNotNull({name})" in filters for name in TRAINING_COLUMNS)


def test_genre_filter_is_pushed_down(spark, awkward_dir):
    assert "EqualTo(genre,Tactics)" in get_pushed_filters(
        market.genre_selection(spark, awkward_dir)
    )


def test_report_prunes_unused_columns(spark, awkward_dir):
    scanned_columns = get_scanned_columns(market.top_publishers(spark, awkward_dir))
    assert scanned_columns == {"genre", "publisher", "global_sales"}


def test_live_report_pushes_down_time_filter_and_avoids_global_sort(spark, awkward_dir):
    report_df = predictions.live_report(spark, awkward_dir)
    assert "GreaterThanOrEqual(transaction_time" in get_pushed_filters(report_df)
    assert "TakeOrderedAndProject" in get_physical_plan(report_df)
    assert "rangepartitioning" not in get_physical_plan(report_df)


def test_scoring_avoids_shuffles_and_python_udfs(spark, learnable_dir, saved_model):
    records_df = read_table(spark, learnable_dir, "sale_feed")
    scored_df = score_records(records_df, SalesModel.load(saved_model)).select(
        PREDICTION_SCHEMA.names
    )
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(scored_df), re.MULTILINE
    )
    assert "Exchange" not in operators
    assert not re.search("Python|Arrow|Pandas", " ".join(operators))
    assert all(
        f"IsNotNull({name})" in get_pushed_filters(scored_df) for name in MODEL_INPUTS
    )


def test_csv_lines_are_parsed_once_when_filtered(spark, awkward_dir):
    records_df = parse_feed_files(read_table(spark, awkward_dir, "feed_files"))
    assert (
        get_physical_plan(records_df.where("release_year > 2000")).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_raw_text_is_repartitioned_only_for_small_tables(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(tables, "_TASK_BYTES", 100)
    assert "hashpartitioning(file_id" in get_physical_plan(
        read_table(spark, awkward_dir, "feed_files")
    )
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 100)
    assert "Exchange" not in get_physical_plan(
        read_table(spark, awkward_dir, "feed_files")
    )


def test_initially_small_stream_distributes_backlog_across_all_cores(
    spark, tmp_path, folder
):
    n_cores = spark.sparkContext.defaultParallelism
    files = [
        {"file_id": n, "file_text": "header\n1,Game"} for n in range(4 * n_cores + 1)
    ]
    data_dir = write_tables(tmp_path / "data", feed_files=files[:1])
    records_df = parse_feed_files(stream_table(spark, data_dir, "feed_files"))
    assert "Repartition" not in records_df._jdf.queryExecution().analyzed().toString()
    job = append_to_folder(
        records_df.select(spark_partition_id().alias("task")), folder
    )
    job.catch_up()
    write_tables(data_dir, files=4 * n_cores, feed_files=files[1:])
    assert job.catch_up().distinct().count() >= n_cores


def test_upsert_partially_aggregates_hot_keys_before_shuffle(spark, awkward_dir):
    input_dfs = [
        read_table(spark, awkward_dir, name) for name in ("game_history", "sale_feed")
    ]
    plan = get_physical_plan(upsert_feed(*input_dfs))
    assert "partial_max" in plan and "Window" not in plan


def test_records_are_partially_deduplicated_before_single_shuffle(
    spark, tmp_path, folder
):
    duplicates = [record(n) for n in range(3000)]
    data_dir = write_tables(tmp_path / "data", files=3, sale_feed=duplicates)
    query = deduplicate_records(
        stream_table(spark, data_dir, "sale_feed"), folder
    ).start("0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    execution = query._jsq.streamingQuery().lastExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert re.findall(r"(\w+)#", shuffle_input) == SALE_RECORD_SCHEMA.names
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numRowsUpdated == 1
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 3


def test_repair_result_does_not_recompute_duplicate_counts(spark, awkward_dir):
    assert "Exchange" not in get_physical_plan(
        predictions.prediction_table_repair(spark, awkward_dir)
    )


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_reports_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, awkward_dir, job
):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)
