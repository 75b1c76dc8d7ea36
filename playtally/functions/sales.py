"""Column expressions for aggregating and comparing sales."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

# A prediction is acceptable if its absolute error, in millions, is below this threshold.
TOLERANCE = 2.0

_TIE_DECIMALS = 6
_MAX_EXACT_HUNDREDTHS_VALUE = 2.0**53 / 100


def sum_sales(sales: Column) -> Column:
    """Sum the non-null sales values, returning 0 if there are none.

    Floating-point addition is order-dependent, so a plain sum would vary with partitioning and
    batch boundaries. Whole hundredths are summed exactly, and the remainders (usually zero) are
    summed separately. Re-aggregating these partial sums is also exact.
    """
    hundredths = when(F.abs(sales) < _MAX_EXACT_HUNDREDTHS_VALUE, rint(sales * 100))
    hundredths = hundredths.otherwise(0.0)
    return coalesce(F.sum(hundredths) / 100 + F.sum(sales - hundredths / 100), lit(0.0))


def round_for_ranking(total: Column) -> Column:
    """Round a total so that values equal to six decimal places tie in rankings."""
    return F.round(total, _TIE_DECIMALS)


def residual() -> Column:
    """Return the signed prediction error, ``ai_prediction - real_sales``."""
    return col("ai_prediction") - col("real_sales")


def within_tolerance(deviation: Column) -> Column:
    """Return whether the absolute deviation is strictly below ``TOLERANCE``; false for null."""
    return coalesce(F.abs(deviation) < TOLERANCE, lit(False))
