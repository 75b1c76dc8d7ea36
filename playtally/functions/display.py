"""Number formatting for report cards. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    call_function,
    concat,
    format_number,
    format_string,
    get,
    greatest,
    length,
    lit,
    overlay,
    repeat,
    replace,
    substring_index,
    transform,
    when,
)

_DOUBLE_DIGITS = 17


def whole_number_text(number: Column) -> Column:
    """Round half-even to an integer and format with thousands separators, e.g. ``1,234``."""
    return format_number(bround(number), 0)


def two_decimals_text(number: Column) -> Column:
    """Format to two decimals, ungrouped, rounding the binary value half-even: 2.675 -> ``2.67``."""
    return call_function("format_number", number, lit("0.00"))


def shortest_text(number: Column) -> Column:
    """Format a double as its shortest round-trip string: no exponent, at least one decimal."""
    magnitude = F.abs(number)
    candidates = array(
        *[format_string(f"%.{n}e", magnitude) for n in range(_DOUBLE_DIGITS)]
    )
    lossless_candidates = F.filter(
        candidates, lambda text: text.try_cast("double") == magnitude
    )
    sign = when(number.cast("string").startswith("-"), "-").otherwise("")
    return concat(
        sign, get(transform(lossless_candidates, _expand_scientific_notation), 0)
    )


def format_millions(text: Column) -> Column:
    """Format ``0.25`` as ``0.25M``."""
    return concat(text, lit("M"))


def format_dollar_millions(text: Column) -> Column:
    """Format ``0.25`` as ``$0.25M``."""
    return concat(lit("$"), format_millions(text))


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    exponent = substring_index(scientific, "e", -1).cast("int")
    padded = concat(
        repeat(lit("0"), -exponent),
        digits,
        repeat(lit("0"), exponent + 2 - length(digits)),
    )
    return overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
