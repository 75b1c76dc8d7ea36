"""DuckDB reference queries for the jobs in ``market``."""

from itertools import combinations

from playtally.plans.shared_sql import LISTINGS, TOTAL_SALES, build_kpi_query
from playtally.schemas import SALES_COLUMNS

_LISTINGS_BY_FILTER_OPTION = f"""{LISTINGS}, chosen AS (
    SELECT true AS is_all, 'Tümü' AS choice, * FROM listings
    UNION ALL
    SELECT false, genre, * FROM listings WHERE genre IS NOT NULL
)"""

_KPI_CTES = f"{_LISTINGS_BY_FILTER_OPTION}, cards AS ({build_kpi_query('chosen', 'is_all, choice')})"

KPI_CARDS = f"""
WITH {_KPI_CTES}
SELECT * FROM cards
UNION ALL
SELECT true, 'Tümü', 0, 0, NULL, NULL WHERE NOT EXISTS (FROM listings)
"""

FORMATTED_KPI_CARDS = f"""
WITH {_KPI_CTES}
SELECT choice AS selection, total_games IS NULL AS is_empty,
       format('{{:,}}', coalesce(total_games, 0)) AS games_text,
       format('${{:,}}M', round_even(round(coalesce(total_sales, 0), 6), 0)::BIGINT) AS sales_text,
       best_year, top_platform
FROM (VALUES (true, 'Tümü'), (false, 'Tactics'), (false, 'Opera')) AS wanted(is_all, choice)
LEFT JOIN cards USING (is_all, choice)
"""

GENRE_FILTER_OPTIONS = f"""
WITH {LISTINGS}
SELECT true AS is_all, 'Tümü' AS choice, 0 AS pos
UNION ALL
SELECT false, genre, row_number() OVER (ORDER BY min(game_rank))::INTEGER
FROM listings WHERE genre IS NOT NULL GROUP BY genre
"""

TACTICS_LISTINGS = f"WITH {LISTINGS} SELECT * FROM listings WHERE genre = 'Tactics'"

YEARLY_SALES = f"""
WITH {_LISTINGS_BY_FILTER_OPTION}
SELECT is_all, choice, release_year, {TOTAL_SALES} AS total_sales
FROM chosen WHERE release_year IS NOT NULL GROUP BY ALL
"""

TOP_PUBLISHERS = f"""
WITH {_LISTINGS_BY_FILTER_OPTION}
SELECT is_all, choice,
       row_number() OVER (PARTITION BY is_all, choice
                          ORDER BY round({TOTAL_SALES}, 6) DESC, publisher)::INTEGER AS pos,
       publisher, {TOTAL_SALES} AS total_sales
FROM chosen WHERE publisher IS NOT NULL GROUP BY is_all, choice, publisher QUALIFY pos <= 10
"""

TOP_TITLES = f"""
WITH {_LISTINGS_BY_FILTER_OPTION}
SELECT is_all, choice,
       row_number() OVER (PARTITION BY is_all, choice
                          ORDER BY round({TOTAL_SALES}, 6) DESC, game_name)::INTEGER AS pos,
       game_name, {TOTAL_SALES} AS total_sales, count(*) AS listings,
       count(DISTINCT platform) AS platforms
FROM chosen WHERE game_name IS NOT NULL GROUP BY is_all, choice, game_name QUALIFY pos <= 10
"""

FIRST_ROWS = f"""
WITH {_LISTINGS_BY_FILTER_OPTION}
SELECT is_all, choice,
       row_number() OVER (PARTITION BY is_all, choice ORDER BY game_rank)::INTEGER AS pos,
       * EXCLUDE (is_all, choice)
FROM chosen QUALIFY pos <= 100
"""

TOP_PLATFORM_PER_YEAR = f"""
WITH {LISTINGS}, platforms AS (
    SELECT release_year, platform, count(*) AS games, {TOTAL_SALES} AS sales
    FROM listings WHERE release_year IS NOT NULL AND platform IS NOT NULL GROUP BY ALL
), years AS (
    SELECT release_year, sum(games)::BIGINT AS year_games, fsum(sales) AS year_sales
    FROM platforms GROUP BY ALL
)
SELECT release_year, platform AS top_platform, games, year_games, sales AS platform_sales,
       year_sales, CASE WHEN round(year_sales, 6) <> 0 THEN sales / year_sales END AS sales_share
FROM platforms JOIN years USING (release_year)
QUALIFY row_number() OVER (PARTITION BY release_year ORDER BY games DESC, platform) = 1
"""

PUBLISHER_KPIS = f"""
WITH {LISTINGS}, cards AS ({build_kpi_query("listings", "publisher")})
SELECT publisher, row_number() OVER (ORDER BY round(total_sales, 6) DESC, publisher) AS pos,
       * EXCLUDE (publisher)
FROM cards WHERE publisher IS NOT NULL
"""

_DIMENSIONS = ("genre", "platform", "release_year")


def _build_grouping_set_query(grouping_set: tuple[str, ...]) -> str:
    dimension_columns = ", ".join(
        name if name in grouping_set else f"NULL AS {name}" for name in _DIMENSIONS
    )
    sales_aggs = ", ".join(
        f"coalesce(fsum({name}), 0) AS {name}" for name in SALES_COLUMNS
    )
    not_null_filter = (
        " AND ".join(f"{name} IS NOT NULL" for name in grouping_set) or "true"
    )
    return f"""
    SELECT '{",".join(grouping_set) or "all"}' AS grouped_by, {dimension_columns}, count(*) AS games, {sales_aggs}
    FROM listings WHERE {not_null_filter} GROUP BY ({", ".join(grouping_set)})"""


SUMMARY_CUBE = f"WITH {LISTINGS}" + " UNION ALL ".join(
    _build_grouping_set_query(grouping_set)
    for size in (3, 2, 1, 0)
    for grouping_set in combinations(_DIMENSIONS, size)
)
