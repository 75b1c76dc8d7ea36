"""Accuracy metrics for stored predictions, measured against reported sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from playtally.functions.missing import is_finite
from playtally.functions.sales import residual, within_tolerance
from playtally.functions.times import format_timestamp
from playtally.operators.cleaning import filter_valid_event_times
from playtally.operators.live import LIVE_ROWS, TIE_BREAK_COLUMNS, with_residual
from playtally.operators.ordering import (
    lower_median,
    with_row_index,
    top_n_per_group,
    with_trailing_window,
)
from playtally.storage.folders import materialize

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

_MAX_FRACTIONAL_DOUBLE = 2.0**52


def compute_absolute_errors(predictions: DataFrame) -> DataFrame:
    """Keep rows with finite actual and predicted sales, and add the absolute ``error``."""
    both_finite = is_finite(col("real_sales")) & is_finite(col("ai_prediction"))
    return predictions.filter(both_finite).withColumn("error", F.abs(residual()))


def count_outside_tolerance() -> Column:
    """Return an aggregate that counts ``compute_absolute_errors`` rows outside the tolerance."""
    return count_if(~within_tolerance(col("error")))


def compute_segment_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and the share within tolerance per genre and platform."""
    residual_col = col("residual")
    return (
        with_residual(predictions)
        .groupBy("genre", "platform")
        .agg(
            count("*").alias("records"),
            count(residual_col).alias("compared"),
            avg(residual_col).alias("bias"),
            avg(F.abs(residual_col)).alias("mae"),
            sqrt(avg(residual_col * residual_col)).alias("rmse"),
            try_divide(count_if("within_tolerance"), count(residual_col)).alias(
                "within_share"
            ),
        )
    )


def compute_rolling_error(
    predictions: DataFrame, window_size: int = LIVE_ROWS
) -> DataFrame:
    """Compute MAE and misses over a trailing window for each prediction with a valid event time."""
    errors = filter_valid_event_times(compute_absolute_errors(predictions))
    # Valid timestamps round-trip exactly, so the longer string column is left out of the shuffle.
    indexed = with_row_index(
        errors, ["event_time", *TIE_BREAK_COLUMNS], keep=["event_time", "error"]
    )
    aggregations = {"total_error": F.sum("error"), "misses": count_outside_tolerance()}
    window_rows = least(col("pos") + 1, lit(window_size)).cast("int")
    return with_trailing_window(indexed, window_size, aggregations).select(
        "pos",
        format_timestamp(col("event_time")).alias("transaction_time"),
        window_rows.alias("window_rows"),
        (col("total_error") / window_rows).alias("mae"),
        col("misses").cast("int"),
    )


def find_highest_error_games(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` games per genre by maximum absolute error."""
    game_errors = (
        compute_absolute_errors(predictions)
        .filter(col("game_name").isNotNull())
        .groupBy("genre", "game_name", "platform")
        .agg(
            count("*").alias("records"),
            count_outside_tolerance().alias("misses"),
            F.max("error").alias("max_error"),
            avg("error").alias("mae"),
        )
    )
    top_games = top_n_per_group(
        game_errors, ["genre"], [desc("max_error"), "game_name", "platform"], limit
    )
    return top_games.select("genre", "pos", *game_errors.columns[1:])


def compute_calibration(predictions: DataFrame, band_width: float = 0.25) -> DataFrame:
    """Compute mean and median actual sales for each band of predicted sales."""
    predicted = col("ai_prediction")
    actual = col("real_sales")
    record_count = col("records")
    band_start = when(
        F.abs(predicted) < _MAX_FRACTIONAL_DOUBLE,
        floor(predicted / band_width) * band_width,
    ).otherwise(predicted)
    sales_histogram = materialize(
        compute_absolute_errors(predictions)
        .groupBy(band_start.alias("band_start"), actual)
        .agg(
            count("*").alias("records"),
            F.sum(predicted).alias("estimated"),
            count_outside_tolerance().alias("misses"),
        )
    )
    band_stats = sales_histogram.groupBy("band_start").agg(
        F.sum(record_count).alias("records"),
        (F.sum("estimated") / F.sum(record_count)).alias("mean_prediction"),
        (F.sum(actual * record_count) / F.sum(record_count)).alias("mean_real"),
        (F.sum(record_count - col("misses")) / F.sum(record_count)).alias(
            "within_share"
        ),
    )
    medians = lower_median(sales_histogram, "band_start", "real_sales", "records")
    return band_stats.join(medians, "band_start").select(
        "band_start",
        "records",
        "mean_prediction",
        "mean_real",
        col("median").alias("median_real"),
        "within_share",
    )


def compute_error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of absolute error per genre using a mergeable sketch."""
    fractions = [percentile / 100 for percentile in percentiles]
    by_genre = compute_absolute_errors(predictions).groupBy("genre")
    by_genre = by_genre.agg(
        count("*").alias("records"),
        lit(list(percentiles)).alias("percent"),
        percentile_approx("error", fractions, _QUANTILE_ACCURACY).alias("abs_error"),
    )
    quantiles = by_genre.select(
        "genre", "records", inline(arrays_zip("percent", "abs_error"))
    )
    return quantiles.select("genre", "percent", "records", "abs_error")


def compare_to_baseline(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compare the model's RMSE with that of a historical-mean baseline for each genre.

    The baseline is the training mean for the row's genre and platform, falling back to the genre
    mean and then the global mean. Its error is derived from each segment's mean and variance, so
    only segment-level aggregates are joined.
    """
    segment_stats = (
        compute_absolute_errors(predictions)
        .groupBy("genre", "platform")
        .agg(
            count("*").alias("records"),
            F.sum(col("error") * col("error")).alias("model_squares"),
            avg("real_sales").alias("real_mean"),
            var_pop("real_sales").alias("real_variance"),
        )
    )
    training_totals = materialize(
        training.groupBy("genre", "platform").agg(
            count("*").alias("games"), F.sum("global_sales").alias("sales")
        )
    )
    mean_sales = F.sum("sales") / F.sum("games")
    baseline = coalesce(
        "segment_mean", "genre_mean", training_totals.agg(mean_sales).scalar()
    )
    record_count = col("records")
    return (
        segment_stats.join(
            training_totals.groupBy("genre", "platform").agg(
                mean_sales.alias("segment_mean")
            ),
            ["genre", "platform"],
            "left",
        )
        .join(
            training_totals.groupBy("genre").agg(mean_sales.alias("genre_mean")),
            "genre",
            "left",
        )
        .withColumn(
            "guess_square", col("real_variance") + (col("real_mean") - baseline) ** 2
        )
        .groupBy("genre")
        .agg(
            F.sum(record_count).alias("records"),
            F.sum(when(col("segment_mean").isNull(), record_count).otherwise(0)).alias(
                "fallbacks"
            ),
            sqrt(F.sum("model_squares") / F.sum(record_count)).alias("model_rmse"),
            sqrt(F.sum(col("guess_square") * record_count) / F.sum(record_count)).alias(
                "baseline_rmse"
            ),
        )
    )
