"""Test column expressions against Python's parsing and formatting. All inputs are synthetic."""

import csv
import io
import math
from datetime import datetime
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from playtally.functions import csv_text, display, numbers, times
from playtally.functions.missing import (
    finite_or_null,
    has_text,
    is_finite,
    text_or_null,
)
from playtally.functions.sales import sum_sales, within_tolerance
from tests.support import create_df

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def evaluate(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


def test_null_markers_require_exact_match(spark):
    missing = [None, "", "N/A", "NA", "null", "None", "nan"]
    non_missing = ["n/a", " ", "NA ", "NaN"]
    assert (
        evaluate(spark, text_or_null, missing + non_missing) == [None] * 7 + non_missing
    )
    assert evaluate(spark, has_text, missing + non_missing) == [False] * 7 + [True] * 4


def test_non_finite_numbers_are_treated_as_missing(spark):
    values = [None, math.nan, math.inf, -math.inf, 0.0, -1e308]
    assert evaluate(spark, finite_or_null, values, "double") == [None] * 4 + [
        0.0,
        -1e308,
    ]
    assert evaluate(spark, is_finite, values, "double") == [False] * 4 + [True] * 2


def test_to_year_truncates_decimals_and_returns_null_for_invalid_input(spark):
    valid = dict.fromkeys(
        ["2006", "2006.0", "2006.7", " 2006 ", "2.006e3", "+2006"], 2006
    )
    invalid = dict.fromkeys(
        ["TBA", "2007-08", "2006d", "0x7d6p0", "NaN", "1e999", "9" * 11, ""]
    )
    assert_maps(spark, numbers.to_year, valid | invalid)


def test_to_integer_rejects_decimals_and_overflow(spark):
    expected = {"7": 7, "-7": -7, "2006.0": None, "2147483648": None, "N/A": None}
    assert_maps(spark, lambda text: numbers.to_integer(text, IntegerType()), expected)


def test_to_decimal_accepts_only_dot_separator(spark):
    expected = {
        "0.35": 0.35,
        "5.": 5.0,
        ".5": 0.5,
        "1.0E7": 1e7,
        "0,35": None,
        "1f": None,
    }
    assert_maps(spark, numbers.to_decimal, expected)


def test_to_event_time_requires_exact_format_and_valid_date(spark):
    malformed = [
        "2025-02-30 10:00:00",
        "2025-03-25 10:00",
        "2025-03-25 10:00:00\n",
        "2025-03-25",
    ]
    expected = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    assert_maps(spark, times.to_event_time, expected | dict.fromkeys(malformed))


def test_timestamp_in_dst_gap_round_trips(spark):
    dst_gap_times = ["2025-03-30 02:30:00"]
    round_trip = evaluate(
        spark, lambda t: times.format_timestamp(times.to_event_time(t)), dst_gap_times
    )
    assert round_trip == dst_gap_times


@property_test_settings
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé紙\U0001f3ae', max_size=6), min_size=2), min_size=20
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, csv_text.split_cells, lines) == records
    assert evaluate(spark, csv_text.count_cells, lines) == [
        len(cells) for cells in records
    ]


def test_oversized_and_malformed_lines_do_not_raise(spark):
    lines = ["," * 50_000, '"' + 'a""' * 50_000 + '"', '1,"cut in mid-cell']
    assert [len(cells) for cells in evaluate(spark, csv_text.split_cells, lines)] == [
        50_001,
        1,
        2,
    ]
    assert evaluate(spark, csv_text.has_open_quote, lines) == [False, False, True]


@property_test_settings
@given(st.lists(st.floats(-1e13, 1e13), min_size=50))
def test_kpi_number_formatting_matches_python(spark, generated_values):
    values = [
        2.675,
        0.125,
        0.005,
        -0.001,
        1234.5,
        12345678.9,
        3.0,
        1e-7,
        *generated_values,
    ]
    two_decimals = evaluate(spark, display.two_decimals_text, values, "double")
    assert two_decimals == [f"{value:.2f}" for value in values]
    shortest = evaluate(spark, display.shortest_text, values, "double")
    assert shortest == [np.format_float_positional(value, trim="0") for value in values]


def test_whole_numbers_round_half_even_and_use_thousands_separators(spark):
    expected = {
        0.5: "0",
        1.5: "2",
        1234.5: "1,234",
        1234567.51: "1,234,568",
        None: None,
    }
    assert_maps(spark, display.whole_number_text, expected, "double")


def test_tolerance_bounds_are_exclusive(spark):
    expected = {1.99: True, -1.99: True, 2.0: False, -2.0: False, None: False}
    assert_maps(spark, within_tolerance, expected, "double")


def test_sum_sales_is_exact_regardless_of_partitioning(spark):
    amounts = [(n * 7919 % 100_003) / 100 for n in range(20_000)]
    df = create_df(spark, "sales double", [(amount,) for amount in [*amounts, None]])
    sums = {
        df.repartition(n).agg(sum_sales(col("sales"))).first()[0] for n in (1, 2, 7)
    }
    assert sums == {float(sum(Decimal(str(amount)) for amount in amounts))}
