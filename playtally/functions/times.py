"""Helpers for producers' timezone-naive event times, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    lit,
    make_dt_interval,
    minute,
    substring_index,
    when,
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def to_event_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null on invalid input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which converts through the session time zone and shifts timestamps
    that fall in a daylight saving gap.
    """
    return substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two timezone-naive timestamps, including fractions."""
    return (end - start).cast("decimal(18,6)").cast("double")


def floor_timestamp(timestamp: Column, seconds: int) -> Column:
    """Floor a timezone-naive timestamp to a multiple of ``seconds``, which must divide 3600."""
    seconds_into_hour = minute(timestamp) * 60 + extract(lit("SECOND"), timestamp)
    return timestamp - make_dt_interval(secs=seconds_into_hour % seconds)
