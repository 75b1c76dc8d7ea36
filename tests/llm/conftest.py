"""Reduce shuffle partitions for the corpus tests, since the operators run many short stages."""

import pytest


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
