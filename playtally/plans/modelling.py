"""Jobs that train, apply, evaluate and monitor the sales model."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from playtally.model import drift, evaluation
from playtally.model.categories import (
    FEATURE_COLUMNS,
    INDEX_COLUMNS,
    CategoryIndex,
    with_feature_vector,
)
from playtally.model.export import export_model
from playtally.model.forest import SalesModel
from playtally.model.linear import fit_linear_effects
from playtally.model.scoring import estimate_gaps, score_records
from playtally.operators.cleaning import get_complete_listings, filter_scorable
from playtally.operators.live import with_residual
from playtally.operators.reconcile import refresh_training_rows
from playtally.schemas import MODEL_INPUTS, TRAINING_COLUMNS
from playtally.sources.csv_files import parse_export_lines
from playtally.sources.tables import read_table
from playtally.storage.folders import Location, resolve_job_folder, materialize
from playtally.storage.tables import publish


def train_sales_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the model on the raw CSV export, save it and return its training set predictions."""
    listings = parse_export_lines(read_table(spark, data_dir, "history_csv"))
    training_df = get_complete_listings(
        materialize(listings.select("line_no", *TRAINING_COLUMNS))
    )
    model = _retrain_and_reload_model(training_df, resolve_job_folder(spark, output))
    return model.transform(training_df).select(
        "line_no", *TRAINING_COLUMNS, "prediction"
    )


def model_retrain_with_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on each game's latest feed or history record and overwrite the saved model."""
    listings = read_table(spark, data_dir, "game_history")
    training_df = materialize(
        refresh_training_rows(listings, read_table(spark, data_dir, "sale_feed"))
    )
    model = _retrain_and_reload_model(training_df, resolve_job_folder(spark, output))
    return model.transform(training_df).select(
        "game_rank", "origin", *TRAINING_COLUMNS, "prediction"
    )


def model_export_standalone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the model and export it as an MLlib pipeline that depends only on Spark.

    Returns the feed's distinct model inputs with the category indexes and predictions from the
    reloaded pipeline, alongside the original model's predictions.
    """
    model = SalesModel.fit(_read_training_rows(spark, data_dir))
    exported_model = PipelineModel.load(
        export_model(model, resolve_job_folder(spark, output))
    )
    feed = filter_scorable(read_table(spark, data_dir, "sale_feed"))
    inputs = feed.groupBy(*MODEL_INPUTS).agg(count("*").alias("records"))
    scored_df = model.transform(inputs, "fitted_prediction").drop(*FEATURE_COLUMNS)
    return exported_model.transform(scored_df).select(
        *inputs.columns, *INDEX_COLUMNS, "prediction", "fitted_prediction"
    )


def batch_score_backlog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Batch score the entire stored feed, e.g. after an outage. Reruns overwrite the table."""
    folder = resolve_job_folder(spark, output)
    saved_model = SalesModel.load(resolve_model_location(data_dir, folder, model))
    scored_df = with_residual(
        score_records(read_table(spark, data_dir, "sale_feed"), saved_model)
    )
    columns = ["real_sales", "ai_prediction", "residual", "within_tolerance"]
    return publish(
        scored_df.select("file_id", "line_no", *MODEL_INPUTS, *columns),
        folder / "table",
    )


def estimate_missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales for listings that have all model inputs but no sales value."""
    model = SalesModel.fit(_read_training_rows(spark, data_dir))
    return estimate_gaps(read_table(spark, data_dir, "game_history"), model)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the genres, platforms and publishers in the training data by frequency."""
    return CategoryIndex.fit(_read_training_rows(spark, data_dir)).labels


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's label and its feature vector expanded into columns."""
    training_df = _read_training_rows(spark, data_dir)
    features_df = with_feature_vector(
        CategoryIndex.fit(training_df).encode(training_df)
    )
    feature_exprs = [
        col("entries")[i].alias(name) for i, name in enumerate(FEATURE_COLUMNS)
    ]
    return features_df.withColumn("entries", vector_to_array(col("features"))).select(
        "game_rank", *feature_exprs, col("global_sales").alias("label")
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's genres, platforms and publishers that are absent from the training data."""
    index = CategoryIndex.fit(_read_training_rows(spark, data_dir))
    return drift.find_unseen_labels(read_table(spark, data_dir, "sale_feed"), index)


def input_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feature drift relative to the training data."""
    feed = read_table(spark, data_dir, "sale_feed")
    return drift.compute_daily_drift(feed, _read_training_rows(spark, data_dir))


def model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model against a mean baseline on a 70/30 train/test split of the games."""
    return evaluation.evaluate_holdout(_read_training_rows(spark, data_dir))


def model_depth_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the forest's max depth by cross-validation, then refit on all rows and save it."""
    training_df = _read_training_rows(spark, data_dir)
    scores = evaluation.cross_validate_depths(training_df)
    best_result = scores.filter("is_best").first()
    if best_result:
        SalesModel.fit(training_df, best_result.max_depth).save(
            resolve_job_folder(spark, output)
        )
    return scores


def model_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each of the last three release years, training only on earlier years."""
    return evaluation.backtest_years(_read_training_rows(spark, data_dir))


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's feature importance for each of its four inputs."""
    return evaluation.compute_feature_importance(_read_training_rows(spark, data_dir))


def linear_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable linear model with genre, platform and publisher effects and a trend."""
    return fit_linear_effects(_read_training_rows(spark, data_dir))


def resolve_model_location(
    data_dir: str, folder: Location, model: str | None
) -> Location:
    """Return ``model`` if set, else ``folder/model``, training a model there if none is saved."""
    if model is not None:
        return Location(folder.spark, model)
    default_location = folder / "model"
    if not SalesModel.is_saved(default_location):
        SalesModel.fit(_read_training_rows(folder.spark, data_dir)).save(
            default_location
        )
    return default_location


def _retrain_and_reload_model(
    training_df: DataFrame, model_location: Location
) -> SalesModel:
    """Fit, save and reload the model so that results match what the scoring jobs will produce."""
    SalesModel.fit(training_df).save(model_location)
    return SalesModel.load(model_location)


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_complete_listings(read_table(spark, data_dir, "game_history"))
