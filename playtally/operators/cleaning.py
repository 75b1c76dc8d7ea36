"""Missing-value normalization and row validation for training and scoring."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from playtally.functions.missing import (
    finite_or_null,
    has_text,
    is_finite,
    text_or_null,
    nullify_non_finite,
)
from playtally.functions.numbers import to_year
from playtally.functions.once import evaluate_once
from playtally.functions.times import to_event_time
from playtally.schemas import CATEGORICAL_COLUMNS, MODEL_INPUTS

_TEXT_COLUMNS = ("game_name", *CATEGORICAL_COLUMNS)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` by parsing ``transaction_time``; malformed values become null."""
    return df.withColumn("event_time", to_event_time(col("transaction_time")))


def filter_valid_event_times(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``transaction_time``, parsed into ``event_time``."""
    event_time = evaluate_once(to_event_time(col("transaction_time")))
    return df.withColumn("event_time", event_time).filter(col("event_time").isNotNull())


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Parse release years as integers and normalize all missing values to null."""
    text_columns = {
        name: text_or_null(col(name))
        for name in _TEXT_COLUMNS
        if name in listings.columns
    }
    return nullify_non_finite(listings).withColumns(
        {**text_columns, "release_year": _parse_release_year(listings)}
    )


def get_complete_listings(listings: DataFrame) -> DataFrame:
    """Return normalized listings that have all four model inputs and a sales value."""
    return normalize_listings(
        listings.filter(_all_of(_required_value_checks(listings).values()))
    )


def get_rejected_listings(listings: DataFrame) -> DataFrame:
    """Return the raw listings excluded by ``get_complete_listings``, with their missing columns."""
    checks = _required_value_checks(listings)
    missing_columns = [when(~is_present, name) for name, is_present in checks.items()]
    return listings.filter(~_all_of(checks.values())).select(
        "game_rank",
        "game_name",
        *CATEGORICAL_COLUMNS,
        col("release_year").cast("string").alias("raw_year"),
        finite_or_null(col("global_sales")).alias("global_sales"),
        concat_ws(",", *missing_columns).alias("missing_columns"),
    )


def get_listings_without_sales(listings: DataFrame) -> DataFrame:
    """Return normalized listings that have all four model inputs but no sales value."""
    return filter_scorable(
        normalize_listings(listings.filter(~is_finite(col("global_sales"))))
    )


def is_scorable() -> Column:
    """Check that no model input is null. In the live feed, ``N/A`` is a valid category."""
    return _all_of(col(name).isNotNull() for name in MODEL_INPUTS)


def filter_scorable(records: DataFrame) -> DataFrame:
    """Keep records that the model can score; a sales value is not required."""
    return records.filter(is_scorable())


def _parse_release_year(listings: DataFrame) -> Column:
    year = col("release_year")
    return to_year(year) if dict(listings.dtypes)["release_year"] == "string" else year


def _required_value_checks(listings: DataFrame) -> dict[str, Column]:
    """Build a presence check per training column, using raw columns to allow predicate pushdown."""
    return {
        **{name: has_text(col(name)) for name in CATEGORICAL_COLUMNS},
        "release_year": col("release_year").isNotNull()
        & _parse_release_year(listings).isNotNull(),
        "global_sales": is_finite(col("global_sales")),
    }


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
