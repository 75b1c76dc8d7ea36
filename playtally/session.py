"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CONCURRENT_JOBS = 4

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Long-running streams truncate lineage in every batch; let Spark clean up old checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With an isolated class loader, a stream would recompile its plans on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Results do not depend on its config, so jobs accept any session."""
    merged_settings = {**_DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("playtally")
        .config(map=merged_settings)
        .getOrCreate()
    )


def iceberg_settings(catalog: str, warehouse: str) -> dict[str, str]:
    """Return session settings for an Iceberg Hadoop catalog. Requires the Iceberg runtime JAR."""
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        f"spark.sql.catalog.{catalog}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{catalog}.type": "hadoop",
        f"spark.sql.catalog.{catalog}.warehouse": warehouse,
    }


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run Spark jobs in a thread pool to overlap idle time; return results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
