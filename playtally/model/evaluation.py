"""Evaluate the sales model on held-out data.

Every function expects complete listings. Splits are based on ``game_rank`` or the release year, so
they are reproducible, and category indexes are always fitted on the training split only. Each
function scans the listings at most twice, regardless of how many models it fits.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    sqrt,
    when,
)

from playtally.errors import NoTrainingRowsError
from playtally.functions.sales import within_tolerance
from playtally.model.forest import SalesModel, TrainingSet
from playtally.schemas import CATEGORICAL_COLUMNS, MODEL_INPUTS, TRAINING_COLUMNS
from playtally.session import run_concurrently
from playtally.storage.folders import materialize
from playtally.storage.tables import create_small_df

_FOLD_SCORES_SCHEMA = (
    "max_depth int, fold int, fit_rows bigint, test_rows bigint, "
    "baseline_rmse double, rmse double, mean_rmse double, is_best boolean"
)
_YEAR_SCORES_SCHEMA = (
    "test_year int, fit_rows bigint, test_rows bigint, unseen_rows bigint, "
    "baseline_rmse double, rmse double, mae double, bias double"
)
_IMPORTANCES_SCHEMA = (
    "feature string, distinct_values bigint, importance double, pos int"
)


def evaluate_model(
    model: SalesModel, df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics per group, including the baseline RMSE of predicting the training mean."""
    sales = col("global_sales")
    error = col("prediction") - sales
    return (
        model.transform(df)
        .groupBy(*group_by)
        .agg(
            count("*").alias("test_rows"),
            count_if(model.index.is_unseen(*CATEGORICAL_COLUMNS)).alias("unseen_rows"),
            sqrt(avg((sales - model.sales.mean) ** 2)).alias("baseline_rmse"),
            sqrt(avg(error**2)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            avg(error).alias("bias"),
            avg(within_tolerance(error).cast("int")).alias("within_share"),
        )
    )


def evaluate_holdout(df: DataFrame, train_tenths: int = 7) -> DataFrame:
    """Compute error metrics for the ``fit`` and ``test`` splits (null without training rows)."""
    metric_columns = ("baseline_rmse", "rmse", "mae", "within_share")
    is_train = pmod("game_rank", lit(10)) < train_tenths
    split_df = df.withColumn("split", when(is_train, "fit").otherwise("test"))
    try:
        scores_df = evaluate_model(
            SalesModel.fit(df.filter(is_train)), split_df, ["split"]
        )
    except NoTrainingRowsError:
        scores_df = split_df.groupBy("split").agg(count("*").alias("test_rows"))
        scores_df = scores_df.withColumns(
            dict.fromkeys(metric_columns, lit(None).cast("double"))
        )
    return scores_df.select("split", col("test_rows").alias("n_rows"), *metric_columns)


def cross_validate_depths(
    df: DataFrame, depths: Sequence[int] = (3, 5, 7), folds: int = 3
) -> DataFrame:
    """Compute the RMSE per depth and fold; ``is_best`` flags the depth with the lowest mean RMSE."""
    spark = df.sparkSession
    df = materialize(
        df.select(*TRAINING_COLUMNS, pmod("game_rank", folds).alias("fold"))
    )
    fold_sizes = dict(df.groupBy("fold").count().dropna().collect())

    def evaluate_fold(fold: int) -> list[dict]:
        training_set = TrainingSet.of(df.filter(col("fold") != fold))
        test_df = df.filter(col("fold") == fold)
        fold_info = {"fold": fold, "fit_rows": training_set.sales.rows}
        models = training_set.fit_depths(depths)
        metrics = {
            depth: evaluate_model(model, test_df).first()
            for depth, model in models.items()
        }
        return [
            {"max_depth": depth, **fold_info, **row.asDict()}
            for depth, row in metrics.items()
        ]

    test_folds = sorted(fold_sizes) if len(fold_sizes) > 1 else []
    scores = list(
        chain(
            *run_concurrently(spark, *[partial(evaluate_fold, n) for n in test_folds])
        )
    )
    for score in scores:
        depth_scores = [
            other for other in scores if other["max_depth"] == score["max_depth"]
        ]
        score["mean_rmse"] = fmean(other["rmse"] for other in depth_scores)
    best = min(
        scores, key=lambda score: (score["mean_rmse"], score["max_depth"]), default=None
    )
    results = [
        {**score, "is_best": score["max_depth"] == best["max_depth"]}
        for score in scores
    ]
    return create_small_df(spark, _FOLD_SCORES_SCHEMA, results)


def backtest_years(df: DataFrame, n_years: int = 3) -> DataFrame:
    """Evaluate each of the latest ``n_years`` release years with a model fitted on all prior years."""
    spark = df.sparkSession
    year = col("release_year")
    df = materialize(df.select(*TRAINING_COLUMNS))
    # The extra year is fetched only to ensure that the earliest test year has training data.
    latest_years = df.select(year).distinct().orderBy(year.desc()).take(n_years + 1)
    test_years = [row.release_year for row in latest_years[:-1]]

    def evaluate_year(test_year: int) -> dict:
        model = SalesModel.fit(df.filter(year < test_year))
        metrics = evaluate_model(model, df.filter(year == test_year)).first()
        return {
            "test_year": test_year,
            "fit_rows": model.sales.rows,
            **metrics.asDict(),
        }

    scores = run_concurrently(
        spark, *[partial(evaluate_year, test_year) for test_year in test_years]
    )
    return create_small_df(spark, _YEAR_SCORES_SCHEMA, scores)


def compute_feature_importance(df: DataFrame) -> DataFrame:
    """Rank features by impurity-based importance and report their distinct value counts."""
    distinct_counts = df.agg(*[count_distinct(name) for name in MODEL_INPUTS]).first()
    try:
        importances = SalesModel.fit(df).forest.featureImportances.toArray().tolist()
    except NoTrainingRowsError:
        importances = [0.0] * len(MODEL_INPUTS)
    ranking = sorted(
        zip(importances, MODEL_INPUTS, distinct_counts), key=lambda r: (-r[0], r[1])
    )
    features = [
        {
            "feature": name,
            "distinct_values": n_distinct,
            "importance": importance,
            "pos": pos,
        }
        for pos, (importance, name, n_distinct) in enumerate(ranking, start=1)
    ]
    return create_small_df(df.sparkSession, _IMPORTANCES_SCHEMA, features)
