"""Tests for the training, scoring and evaluation jobs, using brute-force references and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from playtally.errors import (
    InputNotFoundError,
    ModelNotFoundError,
    NoTrainingRowsError,
    ModelSolverError,
)
from playtally.model import evaluation, linear
from playtally.model.forest import SalesModel
from playtally.operators.cleaning import get_complete_listings
from playtally.plans import history_sql, modelling, modelling_sql, streams_sql
from playtally.plans.shared_sql import (
    HAS_MODEL_INPUTS,
    CLEANED_LISTING_COLUMNS,
    LISTINGS,
)
from playtally.schemas import CATEGORICAL_COLUMNS, MODEL_INPUTS, TRAINING_COLUMNS
from playtally.storage.tables import read_published
from tests.support import (
    assert_matches_sql,
    assert_valid_predictions,
    connect_duckdb,
    create_df,
    listing,
    collect_sorted_rows,
)

INPUTS = ", ".join(MODEL_INPUTS)
IS_COMPLETE = f"{HAS_MODEL_INPUTS} AND global_sales IS NOT NULL"


@pytest.fixture(scope="module")
def training(learnable_dir):
    """Return the complete listings, cleaned by DuckDB, as a pandas DataFrame."""
    with connect_duckdb(learnable_dir) as connection:
        return connection.execute(history_sql.COMPLETE_LISTINGS).df()


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def baseline_rmse(train_pdf, test_pdf):
    return pytest.approx(rmse(test_pdf.global_sales - train_pdf.global_sales.mean()))


def has_unseen(train_pdf, test_pdf):
    return ~np.all(
        [test_pdf[name].isin(train_pdf[name]) for name in CATEGORICAL_COLUMNS], axis=0
    )


def assert_beats_baseline(result_df):
    result_pdf = result_df.toPandas()
    assert_valid_predictions(
        collect_sorted_rows(result_df, *MODEL_INPUTS, "prediction"),
        result_pdf.global_sales,
    )
    assert (
        rmse(result_pdf.prediction - result_pdf.global_sales)
        < result_pdf.global_sales.std() / 2
    )


def test_training_uses_all_complete_rows_and_saves_model(spark, learnable_dir, folder):
    result_df = modelling.train_sales_model(spark, learnable_dir, folder.uri)
    lines_sql = (
        f"SELECT line_no, {INPUTS}, global_sales FROM ({history_sql.TYPED_EXPORT})"
    )
    assert_matches_sql(
        result_df.drop("prediction"), f"{lines_sql} WHERE {IS_COMPLETE}", learnable_dir
    )
    assert_beats_baseline(result_df)
    assert SalesModel.load(folder).sales.rows == result_df.count()


def test_training_raises_on_missing_or_empty_input(spark, empty_dir, tmp_path):
    with pytest.raises(InputNotFoundError, match="history_csv"):
        modelling.train_sales_model(spark, str(tmp_path))
    with pytest.raises(NoTrainingRowsError):
        modelling.train_sales_model(spark, empty_dir)


def test_retraining_uses_latest_record_per_game(
    spark, learnable_dir, empty_dir, model, folder
):
    model.save(folder)
    with pytest.raises(NoTrainingRowsError):
        modelling.model_retrain_with_feed(spark, empty_dir, folder.uri)
    assert SalesModel.load(folder).version == 1

    result_df = modelling.model_retrain_with_feed(spark, learnable_dir, folder.uri)
    latest_records_sql = f"""
    WITH {LISTINGS}, live AS (
        SELECT game_rank, 'feed' AS origin, {INPUTS}, global_sales
        FROM (SELECT * REPLACE ({CLEANED_LISTING_COLUMNS}) FROM sale_feed)
        WHERE {IS_COMPLETE} AND game_rank IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY game_rank
            ORDER BY transaction_time DESC NULLS LAST, file_id DESC, line_no DESC) = 1
    )
    FROM live UNION ALL
    SELECT game_rank, 'history', {INPUTS}, global_sales
    FROM training ANTI JOIN live USING (game_rank)"""
    assert_matches_sql(result_df.drop("prediction"), latest_records_sql, learnable_dir)
    assert_beats_baseline(result_df)
    assert SalesModel.load(folder).version == 2


def test_backlog_scoring_is_idempotent(
    spark, learnable_dir, saved_model, training, folder
):
    for _ in range(2):
        modelling.batch_score_backlog(spark, learnable_dir, folder.uri, saved_model.uri)
    stored_df = read_published(folder / "table")
    records_sql = f"""SELECT file_id, line_no, {INPUTS}, global_sales AS real_sales
                  FROM ({streams_sql.CLEAN_RECORDS})"""
    assert_matches_sql(
        stored_df.select(stored_df.columns[:7]), records_sql, learnable_dir
    )
    assert_valid_predictions(
        collect_sorted_rows(stored_df, *MODEL_INPUTS, "ai_prediction"),
        training.global_sales,
    )
    stored_pdf = stored_df.toPandas()
    assert stored_pdf.residual.equals(stored_pdf.ai_prediction - stored_pdf.real_sales)
    assert stored_pdf.within_tolerance.equals(stored_pdf.residual.abs() < 2)
    assert stored_pdf.ai_prediction.corr(stored_pdf.real_sales) > 0.8


def test_scoring_raises_without_model(spark, learnable_dir, folder):
    with pytest.raises(ModelNotFoundError):
        modelling.batch_score_backlog(spark, learnable_dir, model=folder.uri)


def test_imputes_missing_sales_for_otherwise_complete_listings(
    spark, learnable_dir, training
):
    result_df = modelling.estimate_missing_sales(spark, learnable_dir)
    missing_sales_sql = f"""WITH {LISTINGS} SELECT game_rank, {INPUTS} FROM listings
               WHERE {HAS_MODEL_INPUTS} AND global_sales IS NULL"""
    assert_matches_sql(
        result_df.select("game_rank", *MODEL_INPUTS), missing_sales_sql, learnable_dir
    )
    assert_valid_predictions(
        collect_sorted_rows(result_df, *MODEL_INPUTS, "estimated_sales"),
        training.global_sales,
    )
    result_pdf = result_df.toPandas()
    assert result_pdf.has_unseen.tolist() == has_unseen(training, result_pdf).tolist()
    is_top_genre = result_pdf.genre == "Kart"
    assert (
        result_pdf.estimated_sales[is_top_genre].min()
        > result_pdf.estimated_sales[~is_top_genre].max()
    )


def test_model_beats_mean_baseline_on_holdout(spark, learnable_dir, training):
    metrics_by_split = {
        row.split: row
        for row in modelling.model_holdout(spark, learnable_dir).collect()
    }
    is_train = training.game_rank % 10 < 7
    for split, split_pdf in {
        "fit": training[is_train],
        "test": training[~is_train],
    }.items():
        metrics = metrics_by_split[split]
        assert metrics.n_rows == len(split_pdf)
        assert metrics.baseline_rmse == baseline_rmse(training[is_train], split_pdf)
        assert metrics.mae <= metrics.rmse < metrics.baseline_rmse / 2


def test_metrics_match_row_level_errors(model, training_rows):
    scored_pdf = model.transform(training_rows).toPandas()
    errors = scored_pdf.prediction - scored_pdf.global_sales
    metrics = evaluation.evaluate_model(model, training_rows).first()
    expected = (
        rmse(errors),
        errors.abs().mean(),
        errors.mean(),
        (errors.abs() < 2).mean(),
    )
    assert (
        metrics.rmse,
        metrics.mae,
        metrics.bias,
        metrics.within_share,
    ) == pytest.approx(expected)


def test_depth_tuning_flags_and_saves_best_depth(
    spark, learnable_dir, training, folder
):
    metrics_pdf = modelling.model_depth_tuning(
        spark, learnable_dir, folder.uri
    ).toPandas()
    depth_fold_pairs = sorted(zip(metrics_pdf.max_depth, metrics_pdf.fold))
    assert depth_fold_pairs == [
        (depth, fold) for depth in (3, 5, 7) for fold in range(3)
    ]
    mean_rmse = metrics_pdf.groupby("max_depth").rmse.mean()
    for metrics in metrics_pdf.itertuples():
        is_held_out = training.game_rank % 3 == metrics.fold
        assert (metrics.fit_rows, metrics.test_rows) == (
            sum(~is_held_out),
            sum(is_held_out),
        )
        assert metrics.baseline_rmse == baseline_rmse(
            training[~is_held_out], training[is_held_out]
        )
        assert 0.3 < metrics.rmse < metrics.baseline_rmse
        assert metrics.mean_rmse == pytest.approx(mean_rmse[metrics.max_depth])
        assert metrics.is_best == (metrics.max_depth == mean_rmse.idxmin())
    loaded_model = SalesModel.load(folder)
    assert loaded_model.sales.rows == len(training)
    assert max(tree.depth for tree in loaded_model.forest.trees) == mean_rmse.idxmin()


def test_depth_tuning_saves_non_default_best_depth(
    spark, learnable_dir, folder, monkeypatch
):
    metrics_df = create_df(
        spark, "max_depth int, is_best boolean", [(3, True), (5, False)]
    )
    monkeypatch.setattr(evaluation, "cross_validate_depths", lambda df: metrics_df)
    modelling.model_depth_tuning(spark, learnable_dir, folder.uri)
    assert max(tree.depth for tree in SalesModel.load(folder).forest.trees) == 3


def test_backtest_trains_on_earlier_years_only(spark, learnable_dir, training):
    yearly_metrics = modelling.model_year_backtest(spark, learnable_dir).collect()
    assert sorted(metrics.test_year for metrics in yearly_metrics) == [2007, 2008, 2012]
    for metrics in yearly_metrics:
        train_pdf = training[training.release_year < metrics.test_year]
        test_pdf = training[training.release_year == metrics.test_year]
        assert (metrics.fit_rows, metrics.test_rows) == (len(train_pdf), len(test_pdf))
        assert metrics.unseen_rows == has_unseen(train_pdf, test_pdf).sum()
        assert metrics.baseline_rmse == baseline_rmse(train_pdf, test_pdf)
        assert abs(metrics.bias) <= metrics.mae <= metrics.rmse < metrics.baseline_rmse


def test_evaluation_requires_non_empty_train_and_test_splits(spark):
    listings_df = get_complete_listings(
        create_df(spark, "game_history", [listing(9), listing(-3)])
    )
    assert collect_sorted_rows(evaluation.evaluate_holdout(listings_df)) == [
        ("test", 2, None, None, None, None)
    ]
    assert evaluation.cross_validate_depths(listings_df).isEmpty()
    assert evaluation.backtest_years(listings_df).isEmpty()


def test_feature_importance_ranks_predictive_features_first(
    spark, learnable_dir, training
):
    features_pdf = (
        modelling.model_feature_importance(spark, learnable_dir)
        .orderBy("pos")
        .toPandas()
    )
    assert features_pdf.feature[:2].tolist() == ["genre", "publisher"]
    assert features_pdf.importance.is_monotonic_decreasing
    assert features_pdf.importance.sum() == pytest.approx(1)
    assert (
        features_pdf.distinct_values.tolist()
        == training[features_pdf.feature].nunique().tolist()
    )


def test_empty_input_yields_zero_importances_and_no_coefficients(spark, empty_dir):
    assert collect_sorted_rows(
        modelling.model_feature_importance(spark, empty_dir)
    ) == [(name, 0, 0.0, pos) for pos, name in enumerate(sorted(MODEL_INPUTS), start=1)]
    assert modelling.linear_sales_model(spark, empty_dir).isEmpty()


def test_linear_coefficients_match_closed_form_ridge_solution(
    spark, learnable_dir, training
):
    tolerance = 1e-9
    train_pdf = training[list(TRAINING_COLUMNS)]
    design = pd.concat(
        {name: pd.get_dummies(train_pdf[name]) * 1.0 for name in CATEGORICAL_COLUMNS},
        axis=1,
    )
    category_counts = design.sum()
    design["release_year", ""] = (train_pdf.release_year - 2000) / 10
    design["intercept", ""] = 1.0
    penalties = np.diag([0.001] * (design.shape[1] - 1) + [0.0]) * len(train_pdf)
    exact_solution = np.linalg.solve(
        design.T @ design + penalties, design.T @ train_pdf.global_sales
    )

    effects = modelling.linear_sales_model(spark, learnable_dir).collect()
    assert len(effects) == design.shape[1]
    coefficients = {(row.term, row.label): row.coefficient for row in effects}
    assert coefficients == pytest.approx(
        dict(zip(design.columns, exact_solution)), abs=tolerance
    )
    for row in effects:
        assert row.n_rows == category_counts.get((row.term, row.label), len(train_pdf))
        assert row.rmse == pytest.approx(
            rmse(design @ exact_solution - train_pdf.global_sales), abs=tolerance
        )


@pytest.mark.parametrize("sales, penalty", [(1.0, 0.0), (1e308, 0.001)])
def test_linear_model_raises_without_accurate_solution(spark, sales, penalty):
    listings_df = create_df(
        spark, "game_history", [listing(n, global_sales=sales) for n in range(4)]
    )
    with pytest.raises(ModelSolverError):
        linear.fit_linear_effects(get_complete_listings(listings_df), penalty)


def test_export_job_encodes_feed_inputs_and_matches_fitted_predictions(
    spark, learnable_dir, training
):
    result_df = modelling.model_export_standalone(spark, learnable_dir)
    encoded_df = result_df.drop("prediction", "fitted_prediction")
    assert_matches_sql(encoded_df, modelling_sql.ENCODED_FEED_INPUTS, learnable_dir)
    assert result_df.where("NOT prediction <=> fitted_prediction").isEmpty()
    assert_valid_predictions(
        collect_sorted_rows(result_df, *MODEL_INPUTS, "prediction"),
        training.global_sales,
    )
