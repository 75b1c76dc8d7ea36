"""Test the default trigger intervals and catalog settings that deployments rely on."""

from types import SimpleNamespace

import pytest

from playtally.schemas import PREDICTION_SCHEMA
from playtally.session import iceberg_settings
from playtally.sources.tables import stream_table
from playtally.storage.catalog import CatalogTable
from playtally.streaming import scoring, views


@pytest.mark.parametrize(
    "stream, seconds", [("table", 5), ("console", 0), ("live view", 2)]
)
def test_stream_uses_default_trigger_interval(
    spark, empty_dir, saved_model, folder, stream, seconds
):
    feed, log = (
        stream_table(spark, empty_dir, name) for name in ("sale_feed", "prediction_log")
    )
    table = CatalogTable(folder / "predictions")
    jobs = {
        "table": lambda: scoring.score_to_table(
            feed, saved_model, table, folder / "progress"
        ),
        "console": lambda: scoring.score_to_console(feed, saved_model, folder),
        "live view": lambda: views.maintain_live_view(log, folder),
    }
    query = jobs[stream]().start()
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 1000 * seconds
    finally:
        query.stop()


def test_iceberg_settings_configure_hadoop_catalog_with_warehouse_path():
    assert iceberg_settings("lake", "s3a://sales/warehouse") == {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        "spark.sql.catalog.lake": "org.apache.iceberg.spark.SparkCatalog",
        "spark.sql.catalog.lake.type": "hadoop",
        "spark.sql.catalog.lake.warehouse": "s3a://sales/warehouse",
    }


def test_iceberg_table_is_created_and_reset_through_catalog(spark, folder):
    statements = []
    table = CatalogTable(folder, "lake.sales.predictions", table_format="iceberg")
    table._spark = SimpleNamespace(sql=statements.append)
    table.reset()
    definition = f"lake.sales.predictions ({PREDICTION_SCHEMA.toDDL()}) USING iceberg"
    assert [statement.strip() for statement in statements[:3]] == [
        "CREATE NAMESPACE IF NOT EXISTS lake.sales",
        f"CREATE TABLE IF NOT EXISTS {definition}",
        f"REPLACE TABLE {definition}",
    ]
    for statement in statements:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
