"""Helpers for detecting missing values and normalizing them to null."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Placeholders for missing values in exports. Matching is exact, so "n/a" is not a marker.
MISSING_MARKERS = ("", "N/A", "NA", "null", "None", "nan")


def has_text(text: Column) -> Column:
    """Return false for null and missing-value markers. Supports Parquet predicate pushdown."""
    return text.isNotNull() & ~text.isin(*MISSING_MARKERS)


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < math.inf)


def text_or_null(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_cols})
