"""Numeric parsing for string columns. Invalid input returns null instead of failing the job.

Input is validated with a regex because Spark's casts also accept strings such as ``2006d``,
``0x1p3`` and ``Infinity``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def to_integer(text: Column, integer_type: DataType) -> Column:
    """Parse an integer with no decimal point, returning null on invalid input or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(integer_type))


def to_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Overflow returns infinity; ``0,35`` returns null."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def to_year(text: Column) -> Column:
    """Parse a spreadsheet-style year: ``2006``, ``2006.0`` and ``2006.7`` all return 2006."""
    return to_decimal(text).try_cast("int")
