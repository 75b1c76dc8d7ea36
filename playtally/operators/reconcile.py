"""Upserts, reconciliation and deduplication for listings, feed records and predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from playtally.functions.missing import finite_or_null, nullify_non_finite
from playtally.functions.sales import sum_sales
from playtally.operators.cleaning import (
    get_complete_listings,
    filter_valid_event_times,
    normalize_listings,
)
from playtally.operators.lookups import join_large_lookup
from playtally.operators.ordering import greatest_per_key
from playtally.schemas import LISTING_SCHEMA, TRAINING_COLUMNS

# Output schema of ``compare_with_listings``.
COMPARISON_SCHEMA = (
    "file_id bigint, line_no int, game_rank bigint, "
    "live_sales double, history_sales double, sales_change double, status string"
)

_LATEST_RECORD_ORDER = ("transaction_time", "file_id", "line_no")


def upsert_feed(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each game's latest complete feed record with a valid event time into the history.

    ``action`` indicates whether a listing was ``updated``, ``inserted`` or ``kept``.
    """
    latest_records = _get_latest_per_game(
        get_complete_listings(filter_valid_event_times(feed)), LISTING_SCHEMA.names
    )
    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        _join_on_rank(
            normalize_listings(listings).select(LISTING_SCHEMA.names), latest_records
        )
        .select(coalesce(new, old).alias("listing"), action.alias("action"))
        .select("listing.*", "action")
    )


def refresh_training_rows(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one training row per game: its latest complete feed record, otherwise its listing."""
    columns = ["game_rank", *TRAINING_COLUMNS]
    latest_records = _get_latest_per_game(get_complete_listings(feed), columns)
    origin = when(col("new").isNull(), "history").otherwise("feed")
    return (
        _join_on_rank(get_complete_listings(listings).select(columns), latest_records)
        .select(origin.alias("origin"), coalesce("new", "old").alias("row"))
        .select("origin", "row.*")
    )


def compare_with_listings(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each feed record's sales with its historical listing and assign a ``status``."""
    sales = finite_or_null(col("global_sales"))
    live_df = records.select(
        "file_id", "line_no", "game_rank", sales.alias("live_sales")
    )
    history_df = listings.select(
        "game_rank", sales.alias("history_sales"), lit(True).alias("listed")
    )
    sales_change = col("live_sales") - col("history_sales")
    status = (
        when(col("game_rank").isNull(), "no_rank")
        .when(col("listed").isNull(), "unlisted")
        .when(sales_change.isNull(), "no_figure")
        .when(sales_change == 0, "same")
        .otherwise("changed")
    )
    return join_large_lookup(live_df, history_df, "game_rank").select(
        *live_df.columns,
        "history_sales",
        sales_change.alias("sales_change"),
        status.alias("status")
    )


def find_duplicate_listings(listings: DataFrame) -> DataFrame:
    """Find games listed under multiple ranks with the same title, platform and year.

    ``surplus_sales`` is the amount that duplicates after the first listing add to report totals.
    """
    valid_listings = normalize_listings(listings).filter(
        "game_name IS NOT NULL AND platform IS NOT NULL"
    )
    first_listing_sales = coalesce(min_by("global_sales", "game_rank"), lit(0.0))
    game_stats = valid_listings.groupBy("game_name", "platform", "release_year").agg(
        count("*").alias("listings"),
        F.min("game_rank").alias("first_rank"),
        F.max("game_rank").alias("last_rank"),
        (sum_sales(col("global_sales")) - first_listing_sales).alias("surplus_sales"),
    )
    return game_stats.filter(col("listings") > 1)


def latest_per_game(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each title and platform."""
    order_columns = ["transaction_time", "genre", "real_sales", "ai_prediction"]
    return greatest_per_key(predictions, ["game_name", "platform"], order_columns)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count occurrences in ``copies``, treating non-finite numbers as null."""
    return nullify_non_finite(df).groupBy(df.columns).agg(count("*").alias("copies"))


def _get_latest_per_game(records: DataFrame, columns: list[str]) -> DataFrame:
    keyed_records = records.filter(col("game_rank").isNotNull()).select(
        *columns, *_LATEST_RECORD_ORDER
    )
    return greatest_per_key(keyed_records, ["game_rank"], _LATEST_RECORD_ORDER).select(
        columns
    )


def _join_on_rank(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Full outer join on ``game_rank``. The key is unique on both sides, so there is no skew."""
    target_df = target_df.select("game_rank", struct(*target_df.columns).alias("old"))
    source_df = source_df.select("game_rank", struct(*source_df.columns).alias("new"))
    return target_df.join(source_df, "game_rank", "full")
