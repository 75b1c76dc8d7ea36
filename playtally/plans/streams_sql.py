"""DuckDB reference queries for the final output of ``streams`` jobs that use no random forest."""

from playtally.plans.modelling_sql import FEATURES, LABELS
from playtally.plans.shared_sql import (
    FEED,
    LISTINGS,
    LIVE_VIEW,
    PREDICTIONS,
    PARSED_SALES_COLUMNS,
    TOTAL_SALES,
    split_csv_line,
    build_kpi_query,
    parse_integer,
)
from playtally.schemas import PREDICTION_SCHEMA, SALE_RECORD_SCHEMA

_RECORD_COLUMNS = ", ".join(SALE_RECORD_SCHEMA.names)
_PREDICTION_COLUMNS = ", ".join(PREDICTION_SCHEMA.names)

DELIVERED_RECORDS = rf"""
WITH lines AS (
    SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1)::INTEGER AS line_no
    FROM (SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS texts FROM feed_files)
)
SELECT file_id, line_no, {parse_integer("c[1]", "BIGINT")} AS game_rank, c[2] AS game_name,
       c[3] AS platform, {parse_integer("c[4]", "INTEGER")} AS release_year, c[5] AS genre,
       c[6] AS publisher, {PARSED_SALES_COLUMNS}, c[12] AS transaction_time
FROM (SELECT *, {split_csv_line("line")} AS c FROM lines WHERE line_no > 1 AND line <> '')
"""

CLEAN_RECORDS = f"WITH {FEED} SELECT file_id, line_no, {_RECORD_COLUMNS} FROM scorable"

RECORD_FEATURES = (
    f"WITH {LABELS}, {FEED} SELECT file_id, line_no, {FEATURES} FROM scorable"
)

DISTINCT_RECORDS = f"WITH {FEED} SELECT DISTINCT {_RECORD_COLUMNS} FROM feed"

LISTING_CHANGES = f"""
WITH {LISTINGS}, {FEED}
SELECT file_id, line_no, live.game_rank, live.global_sales AS live_sales,
       listed.global_sales AS history_sales, live_sales - history_sales AS sales_change,
       CASE WHEN live.game_rank IS NULL THEN 'no_rank'
            WHEN listed.game_rank IS NULL THEN 'unlisted'
            WHEN sales_change IS NULL THEN 'no_figure'
            WHEN sales_change = 0 THEN 'same' ELSE 'changed' END AS status
FROM scorable AS live LEFT JOIN listings AS listed ON live.game_rank = listed.game_rank
"""

HOURLY_SALES = f"""
WITH {FEED}
SELECT date_trunc('hour', event_time) AS hour_start, genre, count(*) AS records,
       count(global_sales) AS with_sales, {TOTAL_SALES} AS total_sales
FROM scorable WHERE event_time IS NOT NULL GROUP BY ALL
"""

GENRE_KPIS = f"""
WITH {FEED}
SELECT * RENAME (total_games AS records) FROM ({build_kpi_query("scorable", "genre")})
"""

DAILY_TOP_PUBLISHERS = f"""
WITH {FEED}, totals AS (
    SELECT event_time::DATE AS sale_day, publisher, count(*) AS records,
           {TOTAL_SALES} AS total_sales
    FROM scorable WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT sale_day,
       row_number() OVER (PARTITION BY sale_day
                          ORDER BY round(total_sales, 6) DESC, publisher)::INTEGER AS pos,
       publisher, records, total_sales
FROM totals QUALIFY pos <= 10
"""

ACTIVITY_PERIODS = f"""
WITH {FEED}, moments AS (
    SELECT event_time, count(*) AS n,
           date_diff('second', lag(event_time) OVER (ORDER BY event_time), event_time) AS pause
    FROM feed WHERE event_time IS NOT NULL GROUP BY event_time
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60) OVER (ORDER BY event_time) AS period_no FROM moments
)
SELECT min(event_time) AS first_time, max(event_time) AS last_time, sum(n)::BIGINT AS records,
       max(pause) FILTER (pause > 60) AS silent_seconds
FROM numbered GROUP BY period_no
"""

ACCURACY_ALERTS = f"""
WITH {PREDICTIONS}, windowed AS (
    SELECT abs_error,
           time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM compared WHERE event_time IS NOT NULL
)
SELECT window_start, count(*) AS records, count(*) FILTER (abs_error >= 2) AS misses,
       avg(abs_error) AS mae, records >= 25 AND 10 * misses > records AS alert
FROM windowed GROUP BY window_start
"""

FINAL_LIVE_VIEW = f"""
WITH {LIVE_VIEW} SELECT pos, {_PREDICTION_COLUMNS}, total_rows, newest_time FROM live_view
"""

LATEST_PER_GAME = f"""
WITH {PREDICTIONS}
SELECT {_PREDICTION_COLUMNS} FROM rated WHERE game_name IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_name, platform
    ORDER BY event_time DESC, genre DESC, real_sales DESC NULLS LAST, ai_prediction DESC NULLS LAST
) = 1
"""
