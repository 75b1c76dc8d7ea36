"""Batch jobs that validate and profile the live feed."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import csv_quality, feed
from playtally.sources.tables import read_table
from playtally.storage.folders import resolve_job_folder, materialize
from playtally.storage.tables import publish


def feed_file_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate file headers and column counts, quarantine invalid files and flag duplicates."""
    validation_results = materialize(
        csv_quality.inspect_files(read_table(spark, data_dir, "feed_files"))
    )
    publish(
        csv_quality.filter_invalid_files(validation_results),
        resolve_job_folder(spark, output),
    )
    return csv_quality.flag_duplicate_files(validation_results)


def feed_arrival_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of invalid, early and late records, and the median and maximum delay."""
    return feed.compute_arrival_quality(read_table(spark, data_dir, "sale_feed"))


def approx_distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct games and publishers in the feed by day and genre."""
    return feed.estimate_daily_cardinality(read_table(spark, data_dir, "sale_feed"))


def approx_frequent_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the publishers that make up at least one percent of the feed."""
    return feed.find_frequent_publishers(read_table(spark, data_dir, "sale_feed"))
