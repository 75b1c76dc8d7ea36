"""Tests for fitting, saving and loading the sales model, using built-in MLlib stages as a reference."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql.functions import avg, col, concat, spark_partition_id

from playtally.errors import ModelNotFoundError, NoTrainingRowsError
from playtally.model import evaluation, forest
from playtally.model.categories import INDEX_COLUMNS
from playtally.model.export import export_model, get_latest_export_path
from playtally.model.forest import SalesModel, TrainingSet
from playtally.operators.cleaning import get_complete_listings, filter_scorable
from playtally.plans import modelling
from playtally.schemas import CATEGORICAL_COLUMNS, MODEL_INPUTS
from playtally.sources.tables import read_table, stream_table
from playtally.streaming.job import append_to_folder
from tests.support import create_df, listing, collect_sorted_rows, write_tables


def create_training_df(spark, listings):
    return get_complete_listings(create_df(spark, "game_history", listings))


def collect_predictions(model, df):
    return collect_sorted_rows(model.transform(df), "game_rank", "prediction")


def mean_squared_error(model, df):
    error = col("prediction") - col("global_sales")
    return model.transform(df).agg(avg(error**2)).first()[0]


def test_forest_has_fifty_trees_and_uses_categorical_splits(model):
    assert model.forest.getNumTrees == 50
    assert max(tree.depth for tree in model.forest.trees) == 5
    debug_string = model.forest.toDebugString
    assert all(
        f"feature {n} in {{" in debug_string and f"feature {n} <=" not in debug_string
        for n in range(3)
    )


def test_category_indexes_match_string_indexer(
    spark, model, training_rows, learnable_dir
):
    mllib_cols = [f"mllib_{name}" for name in CATEGORICAL_COLUMNS]
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL_COLUMNS), outputCols=mllib_cols, handleInvalid="keep"
    )
    records_df = filter_scorable(read_table(spark, learnable_dir, "sale_feed"))
    indexed_df = indexer.fit(training_rows).transform(model.index.encode(records_df))
    assert indexed_df.filter(model.index.is_unseen("publisher")).count() > 0
    # MLlib breaks ties by UTF-16 code unit, which can differ from code point order only for non-ASCII labels.
    indexed_df = indexed_df.filter(concat(*CATEGORICAL_COLUMNS).rlike(r"^\p{ASCII}*$"))
    assert collect_sorted_rows(
        indexed_df, *CATEGORICAL_COLUMNS, *INDEX_COLUMNS
    ) == collect_sorted_rows(indexed_df, *CATEGORICAL_COLUMNS, *mllib_cols)


def test_fit_is_independent_of_partitioning_and_row_order(model, training_rows):
    refitted_model = SalesModel.fit(
        training_rows.repartition(5).sortWithinPartitions("game_name")
    )
    assert collect_predictions(refitted_model, training_rows) == collect_predictions(
        model, training_rows
    )


def test_loaded_model_matches_original_predictions(model, saved_model, training_rows):
    assert collect_predictions(
        SalesModel.load(saved_model), training_rows
    ) == collect_predictions(model, training_rows)


def test_exported_pipeline_scores_raw_columns_with_only_mllib_stages(
    spark, model, learnable_dir, folder
):
    with pytest.raises(ModelNotFoundError):
        get_latest_export_path(folder / "export")
    paths = [export_model(model, folder / "export") for _ in range(2)]
    assert get_latest_export_path(folder / "export") == paths[1] != paths[0]
    pipeline = PipelineModel.load(paths[1])
    assert all(
        type(stage).__module__.startswith("pyspark.ml") for stage in pipeline.stages
    )

    columns = [*MODEL_INPUTS, *INDEX_COLUMNS, "prediction"]
    batch_df, stream_df = (
        filter_scorable(read(spark, learnable_dir, "sale_feed")).select(*MODEL_INPUTS)
        for read in (read_table, stream_table)
    )
    sink_df = append_to_folder(
        pipeline.transform(stream_df).select(columns), folder
    ).catch_up()
    expected = collect_sorted_rows(model.transform(batch_df), *columns)
    assert (
        collect_sorted_rows(pipeline.transform(batch_df), *columns)
        == collect_sorted_rows(sink_df)
        == expected
    )


def test_only_successful_save_replaces_model(model, folder, monkeypatch):
    with pytest.raises(ModelNotFoundError, match="Train one first"):
        SalesModel.load(folder)
    model.save(folder)
    model.save(folder)
    assert SalesModel.load(folder).version == 2

    def fail_write(_):
        raise OSError("made-up failure")

    monkeypatch.setattr(RandomForestRegressionModel, "write", fail_write)
    with pytest.raises(OSError):
        model.save(folder)
    assert SalesModel.load(folder).version == 2


def test_fit_raises_without_complete_rows(spark):
    with pytest.raises(NoTrainingRowsError):
        SalesModel.fit(
            create_training_df(
                spark, [listing(1, release_year="TBA"), listing(2, genre="N/A")]
            )
        )


def test_fit_succeeds_with_single_row(spark):
    fitted_model = SalesModel.fit(
        create_training_df(spark, [listing(1, global_sales=2.5)])
    )
    unseen_df = create_training_df(
        spark, [listing(2, genre="Opera", release_year="2030")]
    )
    assert collect_predictions(fitted_model, unseen_df) == [(2, 2.5)]


def test_high_cardinality_publisher_indexes_match_reported_indexes(spark, tmp_path):
    n_publishers = 4200
    listings = [
        listing(n, publisher=f"Studio {n % n_publishers}", global_sales=n % 2 * 4.0)
        for n in range(4 * n_publishers)
    ]
    train_df = create_training_df(spark, listings)
    fitted_model = SalesModel.fit(train_df, depth=2)
    reported_df = modelling.category_index(
        spark, write_tables(tmp_path, game_history=listings)
    )
    model_indexes = collect_sorted_rows(
        fitted_model.transform(train_df).select("publisher", "publisher_idx").distinct()
    )
    assert model_indexes == collect_sorted_rows(
        reported_df.filter("feature = 'publisher'"), "label", "idx"
    )
    assert (
        len({index for _, index in model_indexes})
        == n_publishers
        == fitted_model.forest.getMaxBins() - 1
    )
    label_variance = 4
    assert mean_squared_error(fitted_model, train_df) < label_variance / 2


def test_all_rows_with_identical_features_are_passed_to_mllib(spark, monkeypatch):
    def spy_fit(regressor, examples_df):
        captured_examples.extend(
            collect_sorted_rows(examples_df.filter("weight > 0"), "label", "weight")
        )
        return original_fit(regressor, examples_df)

    captured_examples = []
    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    labels = [1.5] * 1003 + [n / 4 for n in range(200)]
    listings = [listing(n, global_sales=label) for n, label in enumerate(labels)]
    TrainingSet.of(create_training_df(spark, listings)).fit(trees=2)
    assert captured_examples == [(label, 1.0) for label in sorted(labels)]


@pytest.mark.parametrize("tasks_per_core", [1, 4])
def test_training_partitions_scale_with_row_count_and_stay_balanced(
    spark, monkeypatch, tasks_per_core
):
    rows_per_task = 200
    monkeypatch.setattr(forest, "_EXAMPLES_PER_TASK", rows_per_task, raising=False)
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    listings = [listing(n, global_sales=n / 4) for n in range(n_tasks * rows_per_task)]
    examples_df = TrainingSet.of(create_training_df(spark, listings)).examples.filter(
        "weight > 0"
    )
    partition_counts_df = (
        examples_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert (len(partition_sizes), sum(partition_sizes)) == (n_tasks, len(listings))
    assert max(partition_sizes) < 1.5 * rows_per_task


def test_cross_validation_fits_once_per_fold_and_matches_separate_fits(
    training_rows, monkeypatch
):
    def spy_fit(regressor, examples_df):
        fitted_depths.append(regressor.getMaxDepth())
        return original_fit(regressor, examples_df)

    fitted_depths = []
    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    metrics_df = evaluation.cross_validate_depths(
        training_rows, depths=(1, 4, 3), folds=2
    )
    assert fitted_depths == [4, 4]

    rmse_by_depth = dict(
        collect_sorted_rows(metrics_df.filter("fold = 0"), "max_depth", "rmse")
    )
    is_held_out = col("game_rank") % 2 == 0
    training_set = TrainingSet.of(training_rows.filter(~is_held_out))
    for depth in (1, 3):
        expected_df = evaluation.evaluate_model(
            training_set.fit(depth), training_rows.filter(is_held_out)
        )
        assert rmse_by_depth[depth] == pytest.approx(
            expected_df.first().rmse, rel=1e-12
        )
