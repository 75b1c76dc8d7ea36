"""DuckDB reference queries for the jobs in ``history``."""

from playtally.plans.shared_sql import (
    FEED,
    HAS_MODEL_INPUTS,
    CLEANED_LISTING_COLUMNS,
    LISTINGS,
    PARSED_SALES_COLUMNS,
    split_csv_line,
    parse_integer,
    text,
    parse_year,
)
from playtally.schemas import LISTING_SCHEMA

_EXPORT_LINES = f"""export_lines AS (
    SELECT line_no, line_text, {split_csv_line("line_text")} AS c
    FROM history_csv WHERE line_text <> '' AND NOT starts_with(line_text, 'Rank,')
)"""

TYPED_EXPORT = f"""
WITH {_EXPORT_LINES}
SELECT line_no, {parse_integer("c[1]", "BIGINT")} AS game_rank, {text("c[2]")} AS game_name,
       {text("c[3]")} AS platform, {parse_year("c[4]")} AS release_year, {text("c[5]")} AS genre,
       {text("c[6]")} AS publisher, {PARSED_SALES_COLUMNS}
FROM export_lines
"""

EXPORT_COLUMN_PROFILE = rf"""
WITH {_EXPORT_LINES}, kinds AS (
    SELECT pos, CASE
        WHEN {text("c[pos]")} IS NULL OR c[pos] = 'NaN' THEN 'missing'
        WHEN regexp_full_match(c[pos], '-?[0-9]+') THEN 'integer'
        WHEN regexp_full_match(c[pos], '-?[0-9]+\.[0-9]*') THEN 'decimal'
        ELSE 'text' END AS kind
    FROM (SELECT c, unnest(range(1, 12)) AS pos FROM export_lines
          WHERE len(regexp_extract_all(line_text, '"')) % 2 = 0)
), counts AS (
    SELECT pos::INTEGER AS pos, {LISTING_SCHEMA.names}[pos] AS column_name,
           count(*) FILTER (kind = 'missing') AS missing_cells,
           count(*) FILTER (kind = 'integer') AS integer_cells,
           count(*) FILTER (kind = 'decimal') AS decimal_cells,
           count(*) FILTER (kind = 'text') AS text_cells
    FROM range(1, 12) AS positions(pos) LEFT JOIN kinds USING (pos) GROUP BY pos
)
SELECT *, CASE WHEN text_cells > 0 OR integer_cells + decimal_cells = 0 THEN 'string'
               WHEN decimal_cells > 0 THEN 'double' ELSE 'integer' END AS inferred_type
FROM counts
"""

COMPLETE_LISTINGS = f"WITH {LISTINGS} SELECT * FROM training"

REJECTED_LISTINGS = f"""
WITH {LISTINGS}
SELECT game_rank, stored.game_name, stored.genre, stored.platform, stored.publisher,
       stored.release_year AS raw_year, typed.global_sales,
       concat_ws(',', CASE WHEN typed.genre IS NULL THEN 'genre' END,
                      CASE WHEN typed.platform IS NULL THEN 'platform' END,
                      CASE WHEN typed.publisher IS NULL THEN 'publisher' END,
                      CASE WHEN typed.release_year IS NULL THEN 'release_year' END,
                      CASE WHEN typed.global_sales IS NULL THEN 'global_sales' END
       ) AS missing_columns
FROM game_history AS stored JOIN listings AS typed USING (game_rank)
WHERE game_rank NOT IN (SELECT game_rank FROM training)
"""

DUPLICATE_LISTINGS = f"""
WITH {LISTINGS}, in_order AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_name, platform, release_year ORDER BY game_rank) AS n
    FROM listings WHERE game_name IS NOT NULL AND platform IS NOT NULL
)
SELECT game_name, platform, release_year, count(*) AS listings,
       min(game_rank) AS first_rank, max(game_rank) AS last_rank,
       coalesce(fsum(global_sales) FILTER (n > 1), 0) AS surplus_sales
FROM in_order GROUP BY game_name, platform, release_year HAVING count(*) > 1
"""

MERGED_HISTORY = f"""
WITH {LISTINGS}, {FEED}, winners AS (
    SELECT {", ".join(LISTING_SCHEMA.names)}
    FROM (SELECT * REPLACE ({CLEANED_LISTING_COLUMNS}) FROM feed)
    WHERE event_time IS NOT NULL AND game_rank IS NOT NULL AND global_sales IS NOT NULL
      AND {HAS_MODEL_INPUTS}
    QUALIFY row_number() OVER (
        PARTITION BY game_rank ORDER BY event_time DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, CASE WHEN game_rank IN (SELECT game_rank FROM listings)
               THEN 'updated' ELSE 'inserted' END AS action
FROM winners
UNION ALL
SELECT *, 'kept' FROM listings WHERE game_rank NOT IN (SELECT game_rank FROM winners)
"""
