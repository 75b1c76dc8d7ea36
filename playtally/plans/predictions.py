"""Jobs over the stored predictions: live reporting, accuracy metrics and table maintenance."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.functions.missing import nullify_non_finite
from playtally.model.forest import SalesModel
from playtally.operators import accuracy, delivery, live
from playtally.operators.cleaning import get_complete_listings, with_event_time
from playtally.operators.reconcile import deduplicate_with_counts
from playtally.plans.modelling import resolve_model_location
from playtally.sources.tables import read_table
from playtally.storage.catalog import CatalogTable
from playtally.storage.folders import resolve_job_folder
from playtally.storage.tables import publish, stage_to_parquet

_logger = logging.getLogger(__name__)

# Stored rows per output file when compacting a table, to avoid small files.
_ROWS_PER_FILE = 500_000


def live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 25 predictions with residuals, total row count and latest timestamp."""
    return live.report(_read_predictions(spark, data_dir))


def live_latest_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction as KPI cards: title, actual sales, prediction and residual."""
    return live.build_latest_card(_read_predictions(spark, data_dir))


def live_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted sales series for the live chart."""
    return live.build_chart_series(_read_predictions(spark, data_dir))


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event time, residual and tolerance flag to every stored prediction."""
    return live.with_residual(with_event_time(_read_predictions(spark, data_dir)))


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and error metrics by genre and platform."""
    return accuracy.compute_segment_accuracy(_read_predictions(spark, data_dir))


def rolling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error over a rolling 25-row window across the full prediction history."""
    return accuracy.compute_rolling_error(_read_predictions(spark, data_dir))


def worst_predicted_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each genre's ten games with the largest prediction error."""
    return accuracy.find_highest_error_games(_read_predictions(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted sales within each prediction bucket."""
    return accuracy.compute_calibration(_read_predictions(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of each genre's prediction error."""
    return accuracy.compute_error_quantiles(_read_predictions(spark, data_dir))


def predictions_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's RMSE with a historical mean baseline for each genre."""
    training_df = get_complete_listings(read_table(spark, data_dir, "game_history"))
    return accuracy.compare_to_baseline(_read_predictions(spark, data_dir), training_df)


def prediction_table_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_name: str | None = None,
    table_format: str = "parquet",
    first_commit_before: str = "2025-03-10",
) -> DataFrame:
    """Append the stored predictions to a catalog table in two commits, older rows first.

    Returns the final table as seen by a reader that also queried it between the two commits.
    """
    predictions = nullify_non_finite(read_table(spark, data_dir, "prediction_log"))
    time_col = col("transaction_time")
    table = CatalogTable(
        resolve_job_folder(spark, output), table_name, table_format=table_format
    )

    table.append(predictions.filter(time_col < first_commit_before))
    _logger.info(
        "%s holds %d rows after the first commit", table.name, table.read().count()
    )
    table.append(
        predictions.filter(time_col.isNull() | (time_col >= first_commit_before))
    )
    return table.read()


def prediction_table_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and compact the predictions; return each distinct row with its count."""
    predictions = read_table(spark, data_dir, "prediction_log")
    deduped_df = stage_to_parquet(deduplicate_with_counts(predictions))
    num_files = max(1, predictions.count() // _ROWS_PER_FILE)
    publish(
        deduped_df.drop("copies").coalesce(num_files), resolve_job_folder(spark, output)
    )
    return deduped_df


def prediction_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records with missing or duplicate predictions per day."""
    return delivery.reconcile_daily_records(
        *_read_feed_and_predictions(spark, data_dir)
    )


def prediction_table_reconcile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write one prediction per scorable record, dropping duplicates and backfilling missing rows.

    The reconciled table is written to ``output/table``. Orphan predictions, which match no
    scorable record, are written to ``output/quarantine``.
    """
    folder, (feed, predictions) = resolve_job_folder(
        spark, output
    ), _read_feed_and_predictions(spark, data_dir)
    saved_model = SalesModel.load(resolve_model_location(data_dir, folder, model))
    publish(delivery.find_orphan_predictions(feed, predictions), folder / "quarantine")
    return publish(
        delivery.repair_predictions(feed, predictions, saved_model.transform),
        folder / "table",
    )


def scoring_backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring latency and peak backlog per hour."""
    return delivery.compute_hourly_backlog(*_read_feed_and_predictions(spark, data_dir))


def _read_feed_and_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sale_feed"), read_table(
        spark, data_dir, "scored_feed"
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log, or return an empty DataFrame if it has not been written yet."""
    return read_table(spark, data_dir, "prediction_log", missing_ok=True)
