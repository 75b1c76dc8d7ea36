"""Shared DuckDB SQL fragments for the ``_sql`` modules, written for clarity rather than speed."""

from playtally.schemas import SALES_COLUMNS

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def text(expr: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {expr} NOT IN ('', 'N/A', 'NA', 'null', 'None', 'nan') THEN {expr} END"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    double_expr = finite_or_null(f"try_cast({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN {double_expr} END"


def parse_integer(expr: str, sql_type: str) -> str:
    """Return SQL that parses an integer string (no decimal point), or null if invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {sql_type}) END"


def parse_year(expr: str) -> str:
    """Return SQL that parses a numeric string and truncates it to an integer."""
    return f"try_cast(trunc({parse_double(expr)}) AS INTEGER)"


def split_csv_line(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields; empty fields are null."""
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, ''))"""


EVENT_TIME = r"""CASE
    WHEN regexp_full_match(transaction_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND transaction_time >= '0001'
    THEN try_cast(transaction_time AS TIMESTAMP) END"""

TOTAL_SALES = "coalesce(fsum(global_sales), 0)"

HAS_MODEL_INPUTS = """genre IS NOT NULL AND platform IS NOT NULL
    AND publisher IS NOT NULL AND release_year IS NOT NULL"""

PARSED_SALES_COLUMNS = ", ".join(
    f"{parse_double(f'c[{position}]')} AS {name}"
    for position, name in enumerate(SALES_COLUMNS, start=7)
)

_FINITE_SALES = ", ".join(f"{finite_or_null(name)} AS {name}" for name in SALES_COLUMNS)

CLEANED_LISTING_COLUMNS = ", ".join(
    [
        f"{text(name)} AS {name}"
        for name in ("game_name", "platform", "genre", "publisher")
    ]
    + [_FINITE_SALES]
)

LISTINGS = f"""listings AS (
    SELECT * REPLACE ({CLEANED_LISTING_COLUMNS}, {parse_year("release_year")} AS release_year)
    FROM game_history
), training AS (
    SELECT * FROM listings WHERE {HAS_MODEL_INPUTS} AND global_sales IS NOT NULL
)"""

FEED = f"""feed AS (
    SELECT * REPLACE ({_FINITE_SALES}), {EVENT_TIME} AS event_time, arrived_at::DATE AS arrival_day
    FROM sale_feed
), scorable AS (
    SELECT * FROM feed WHERE {HAS_MODEL_INPUTS}
)"""

PREDICTIONS = f"""predictions AS (
    SELECT * REPLACE (
        {finite_or_null("real_sales")} AS real_sales, {finite_or_null("ai_prediction")} AS ai_prediction)
    FROM prediction_log
), rated AS (
    SELECT *, {EVENT_TIME} AS event_time, ai_prediction - real_sales AS residual,
           coalesce(abs(ai_prediction - real_sales) < 2, false) AS within_tolerance
    FROM predictions
), compared AS (
    SELECT *, abs(residual) AS abs_error FROM rated WHERE residual IS NOT NULL
)"""

PREDICTION_ORDER = """transaction_time NULLS FIRST, game_name NULLS FIRST, platform NULLS FIRST,
    genre NULLS FIRST, real_sales NULLS FIRST, ai_prediction NULLS FIRST"""

LIVE_VIEW = f"""{PREDICTIONS}, in_order AS (
    SELECT *, row_number() OVER (ORDER BY {PREDICTION_ORDER}) AS n,
           count(*) OVER () AS total_rows, max(transaction_time) OVER () AS newest_time
    FROM rated
), live_view AS (
    SELECT (n - 1 - greatest(total_rows - 25, 0))::INTEGER AS pos, *
    FROM in_order WHERE n > total_rows - 25
)"""


def build_kpi_query(table: str, keys: str) -> str:
    """Build a query for each group's row count, total sales, best year and top platform."""
    return f"""
    SELECT {keys}, total_games, total_sales, best_year, top_platform
    FROM (SELECT {keys}, count(*) AS total_games, {TOTAL_SALES} AS total_sales
          FROM {table} GROUP BY {keys})
    LEFT JOIN (
        SELECT {keys}, release_year AS best_year FROM {table} WHERE release_year IS NOT NULL
        GROUP BY {keys}, release_year
        QUALIFY row_number() OVER (
            PARTITION BY {keys} ORDER BY round({TOTAL_SALES}, 6) DESC, release_year) = 1
    ) USING ({keys})
    LEFT JOIN (
        SELECT {keys}, platform AS top_platform FROM {table} WHERE platform IS NOT NULL
        GROUP BY {keys}, platform
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, platform) = 1
    ) USING ({keys})"""
