"""Live report of the latest predictions, their residuals and the total row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

from playtally.functions.display import (
    format_dollar_millions,
    format_millions,
    shortest_text,
    two_decimals_text,
)
from playtally.functions.missing import nullify_non_finite
from playtally.functions.sales import residual, within_tolerance
from playtally.operators.cleaning import with_event_time
from playtally.schemas import PREDICTION_SCHEMA

# Number of predictions shown in the live report.
LIVE_ROWS = 25

# Records in a file share a timestamp, so these columns break ties for a deterministic order.
TIE_BREAK_COLUMNS = ("game_name", "platform", "genre", "real_sales", "ai_prediction")
_ROW_ORDER = ("transaction_time", *TIE_BREAK_COLUMNS)


def with_residual(predictions: DataFrame) -> DataFrame:
    """Add ``residual`` and ``within_tolerance``; non-finite numbers become null first."""
    return nullify_non_finite(predictions).withColumns(
        {"residual": residual(), "within_tolerance": within_tolerance(residual())}
    )


def build_live_view(predictions: DataFrame, limit: int = LIVE_ROWS) -> DataFrame:
    """Return the latest rows, oldest first from ``pos`` 0, with ``total_rows`` and ``newest_time``."""
    return _build_view(
        _filter_recent(predictions, limit), limit, _row_count(predictions)
    )


def update_live_view(
    view: DataFrame, new_predictions: DataFrame, limit: int = LIVE_ROWS
) -> DataFrame:
    """Merge new, possibly out-of-order predictions into the view without rereading earlier ones."""
    previous_total = view.agg(coalesce(F.max("total_rows"), lit(0))).scalar()
    candidates = view.select(PREDICTION_SCHEMA.names).union(
        new_predictions.select(PREDICTION_SCHEMA.names)
    )
    return _build_view(candidates, limit, previous_total + _row_count(new_predictions))


def report(predictions: DataFrame, limit: int = LIVE_ROWS) -> DataFrame:
    """Build the live report from a predictions table."""
    return build_view_report(build_live_view(predictions, limit))


def build_view_report(view: DataFrame) -> DataFrame:
    """Build the report from a live view, adding event time, residual and tolerance flag."""
    return with_residual(with_event_time(view)).select(
        "pos",
        *TIE_BREAK_COLUMNS,
        "event_time",
        "residual",
        "within_tolerance",
        "total_rows",
        "newest_time"
    )


def build_latest_card(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction with formatted values for its display cards."""
    return with_residual(build_live_view(predictions, 1)).select(
        "game_name",
        "transaction_time",
        "real_sales",
        "ai_prediction",
        "residual",
        "within_tolerance",
        format_dollar_millions(shortest_text(col("real_sales"))).alias("real_text"),
        format_dollar_millions(two_decimals_text(col("ai_prediction"))).alias(
            "prediction_text"
        ),
        format_millions(two_decimals_text(col("residual"))).alias("residual_text"),
    )


def build_chart_series(predictions: DataFrame, limit: int = LIVE_ROWS) -> DataFrame:
    """Return the latest actual and predicted sales in long format.

    If the input has no time column, ``event_time`` is null and ``pos`` is the chart's axis.
    """
    if "transaction_time" not in predictions.columns:
        predictions = predictions.withColumn(
            "transaction_time", lit(None).cast("string")
        )
    points = with_event_time(build_live_view(predictions, limit))
    value_columns = [
        col("real_sales").alias("real"),
        col("ai_prediction").alias("predicted"),
    ]
    series = points.unpivot(["pos", "event_time"], value_columns, "series", "amount")
    return series.select("pos", "series", "event_time", "amount")


def _filter_recent(predictions: DataFrame, limit: int) -> DataFrame:
    """Keep the latest ``limit`` rows plus ties, or all rows if fewer than that have a timestamp.

    Only the time column is scanned in full. The table is appended roughly in time order, so
    predicate pushdown skips nearly every file when reading the other columns.
    """
    time = col("transaction_time")
    latest_times = predictions.select(time).orderBy(time.desc_nulls_last()).limit(limit)
    non_null_count, cutoff = latest_times.agg(count(time), F.min(time)).first()
    return (
        predictions.filter(time >= cutoff) if non_null_count == limit else predictions
    )


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def _build_view(predictions: DataFrame, limit: int, total_rows: Column) -> DataFrame:
    """Build a view of the latest rows, deriving ``newest_time`` from them to avoid another scan."""
    latest_first = [col(name).desc_nulls_last() for name in _ROW_ORDER]
    sorted_rows = sort_array(collect_list(struct(*_ROW_ORDER)))
    return (
        nullify_non_finite(predictions.select(*_ROW_ORDER))
        .orderBy(latest_first)
        .limit(limit)
        .agg(sorted_rows.alias("rows"), F.max("transaction_time").alias("newest_time"))
        .select(posexplode("rows").alias("pos", "row"), "newest_time")
        .select("pos", "row.*", total_rows.alias("total_rows"), "newest_time")
        .select("pos", *PREDICTION_SCHEMA.names, "total_rows", "newest_time")
    )
