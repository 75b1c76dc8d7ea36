"""Optimizer barrier that prevents repeated evaluation of an expensive expression per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator. Only one is allowed per ``select``.

    Spark pushes a filter below a projection by inlining the column's expression into the filter.
    Generator output cannot be inlined, while filters on other columns are still pushed down.
    """
    return explode(array(expr))
