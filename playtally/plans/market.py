"""Jobs for the historical market report. A missing history table is treated as empty."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.errors import NoTrainingRowsError
from playtally.model.forest import SalesModel
from playtally.operators import market
from playtally.operators.cleaning import get_complete_listings
from playtally.session import run_concurrently
from playtally.sources.csv_files import read_export
from playtally.sources.tables import read_table, require_exists
from playtally.storage.folders import Location, resolve_job_folder, materialize
from playtally.storage.tables import publish

_logger = logging.getLogger(__name__)


def history_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full market report for every genre filter option and return its KPI cards.

    Writes four tables under ``output``: cards, yearly_sales, top_publishers and first_rows.
    """
    return publish_report(
        _read_history(spark, data_dir), resolve_job_folder(spark, output)
    ).cards


def genre_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report's genre filter options in display order."""
    return market.get_genre_filter_options(_read_history(spark, data_dir))


def genre_selection(
    spark: SparkSession, data_dir: str, genre: str | None = "Tactics"
) -> DataFrame:
    """Select all listings of one genre for drill-down or export; None selects every listing."""
    return market.filter_by_genre(_read_history(spark, data_dir), genre)


def history_cards_text(
    spark: SparkSession,
    data_dir: str,
    genres: Sequence[str | None] = (None, "Tactics", "Opera"),
) -> DataFrame:
    """Return formatted KPI cards for the given genres; a None entry selects all listings."""
    return market.format_kpi_cards(
        market.compute_genre_kpis(_read_history(spark, data_dir), genres)
    )


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales for each genre filter option."""
    return market.yearly_sales(_read_history(spark, data_dir))


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten publishers by sales for each genre filter option."""
    return market.get_top_publishers(_read_history(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by sales across all platforms for each genre filter option."""
    return market.get_top_titles(_read_history(spark, data_dir))


def detail_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 listings per genre filter option for the report's detail table."""
    return market.first_rows(_read_history(spark, data_dir))


def platform_leader_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform with the most releases per year and its share of that year's sales."""
    return market.get_top_platform_per_year(_read_history(spark, data_dir))


def publisher_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs and the overall sales rank for each publisher."""
    return market.compute_publisher_kpis(_read_history(spark, data_dir))


def history_summary_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a summary cube over genre, platform and year so filters avoid rescanning listings."""
    return publish(
        market.build_summary_cube(_read_history(spark, data_dir)),
        resolve_job_folder(spark, output),
    )


def train_and_report(export: Location, output_dir: Location) -> DataFrame:
    """Parse the CSV export once and write ``report`` and ``model`` under ``output_dir``.

    Returns the KPI cards with the saved model's RMSE for each filter option. If the export is
    missing, writes an empty report and then raises ``InputNotFoundError``. If there are no complete
    listings, the RMSE is null and any previously saved model remains in use.
    """
    listings = materialize(read_export(export.spark, export.uri, missing_ok=True))
    kpis = publish_report(listings, output_dir / "report").cards
    require_exists(export, "The CSV export")
    training_df = get_complete_listings(listings)
    try:
        SalesModel.fit(training_df).save(output_dir / "model")
    except NoTrainingRowsError as error:
        _logger.warning("No model was saved. %s", error)
        return market.with_model_metrics(
            kpis, training_df.withColumn("prediction", lit(None))
        )
    return market.with_model_metrics(
        kpis, SalesModel.load(output_dir / "model").transform(training_df)
    )


def publish_report(listings: DataFrame, output_dir: Location) -> market.MarketReport:
    """Write the market report's tables under ``output_dir`` and return the published tables."""
    tables = market.build_market_report(listings)._asdict()
    write_tasks = [
        partial(publish, df, output_dir / name) for name, df in tables.items()
    ]
    return market.MarketReport(*run_concurrently(output_dir.spark, *write_tasks))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_history", missing_ok=True)
