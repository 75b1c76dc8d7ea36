"""The results of the jobs in ``predictions``, in DuckDB SQL."""

from playtally.plans.shared_sql import (
    FEED,
    HAS_MODEL_INPUTS,
    LISTINGS,
    LIVE_VIEW,
    PREDICTION_ORDER,
    PREDICTIONS,
)

LIVE_REPORT = f"""
WITH {LIVE_VIEW}
SELECT pos, game_name, platform, genre, real_sales, ai_prediction, event_time, residual,
       within_tolerance, total_rows, newest_time
FROM live_view
"""

# DuckDB writes a double with an exponent below 0.0001 and from 10^16 on, which the job does not.
LATEST_CARD = f"""
WITH {LIVE_VIEW}
SELECT game_name, transaction_time, real_sales, ai_prediction, residual, within_tolerance,
       '$' || real_sales::VARCHAR || 'M' AS real_text,
       printf('$%.2fM', ai_prediction) AS prediction_text,
       printf('%.2fM', residual) AS residual_text
FROM live_view WHERE n = total_rows
"""

CHART_SERIES = f"""
WITH {LIVE_VIEW}
SELECT pos, 'real' AS series, event_time, real_sales AS amount FROM live_view
UNION ALL
SELECT pos, 'predicted', event_time, ai_prediction FROM live_view
"""

RESIDUALS = f"WITH {PREDICTIONS} SELECT * FROM rated"

SEGMENT_ACCURACY = f"""
WITH {PREDICTIONS}
SELECT genre, platform, count(*) AS records, count(residual) AS compared, avg(residual) AS bias,
       avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       avg((abs(residual) < 2)::INTEGER) AS within_share
FROM rated GROUP BY ALL
"""

TRAILING_ERROR = f"""
WITH {PREDICTIONS}, in_order AS (
    SELECT row_number() OVER (ORDER BY {PREDICTION_ORDER}) - 1 AS pos, transaction_time, abs_error
    FROM compared WHERE event_time IS NOT NULL
)
SELECT pos, transaction_time, (count(*) OVER chart)::INTEGER AS window_rows,
       avg(abs_error) OVER chart AS mae,
       (sum((abs_error >= 2)::INTEGER) OVER chart)::INTEGER AS misses
FROM in_order WINDOW chart AS (ORDER BY pos ROWS 24 PRECEDING)
"""

HIGHEST_ERROR_GAMES = f"""
WITH {PREDICTIONS}
SELECT genre,
       row_number() OVER (PARTITION BY genre
                          ORDER BY max(abs_error) DESC, game_name, platform)::INTEGER AS pos,
       game_name, platform, count(*) AS records, count(*) FILTER (abs_error >= 2) AS misses,
       max(abs_error) AS max_error, avg(abs_error) AS mae
FROM compared WHERE game_name IS NOT NULL GROUP BY genre, game_name, platform QUALIFY pos <= 10
"""

CALIBRATION = f"""
WITH {PREDICTIONS}
SELECT floor(ai_prediction * 4) / 4 AS band_start, count(*) AS records,
       avg(ai_prediction) AS mean_prediction, avg(real_sales) AS mean_real,
       list_sort(list(real_sales))[(count(*) + 1) // 2] AS median_real,
       avg(within_tolerance::INTEGER) AS within_share
FROM compared GROUP BY band_start
"""

RMSE_AGAINST_BASELINE = f"""
WITH {PREDICTIONS}, {LISTINGS}, guessed AS (
    SELECT genre, real_sales, residual, segment_mean,
           coalesce(segment_mean, genre_mean, (SELECT avg(global_sales) FROM training)) AS guess
    FROM compared
    LEFT JOIN (SELECT genre, platform, avg(global_sales) AS segment_mean
               FROM training GROUP BY ALL) USING (genre, platform)
    LEFT JOIN (SELECT genre, avg(global_sales) AS genre_mean
               FROM training GROUP BY ALL) USING (genre)
)
SELECT genre, count(*) AS records, count(*) - count(segment_mean) AS fallbacks,
       sqrt(avg(residual ^ 2)) AS model_rmse, sqrt(avg((guess - real_sales) ^ 2)) AS baseline_rmse
FROM guessed GROUP BY genre
"""

FINITE_PREDICTIONS = f"WITH {PREDICTIONS} SELECT * FROM predictions"

DISTINCT_PREDICTIONS = f"""
WITH {PREDICTIONS} SELECT *, count(*) AS copies FROM predictions GROUP BY ALL
"""

DAILY_MISSING_PREDICTIONS = f"""
WITH matched AS (
    SELECT arrived_at::DATE AS arrival_day, {HAS_MODEL_INPUTS} AS is_due,
           (SELECT count(*) FROM scored_feed AS s
            WHERE s.file_id = f.file_id AND s.line_no = f.line_no) AS copies
    FROM sale_feed AS f
)
SELECT arrival_day, count(*) AS records, count(*) FILTER (is_due) AS expected,
       count(*) FILTER (is_due AND copies = 0) AS lost,
       count(*) FILTER (is_due AND copies > 1) AS doubled,
       coalesce(sum(copies - 1) FILTER (is_due AND copies > 1), 0)::BIGINT AS extra_rows,
       coalesce(sum(copies) FILTER (NOT is_due), 0)::BIGINT AS stray_rows,
       sum(copies)::BIGINT AS stored_rows
FROM matched GROUP BY arrival_day
UNION ALL
SELECT NULL, 0, 0, 0, 0, 0, count(*), count(*)
FROM scored_feed ANTI JOIN sale_feed USING (file_id, line_no) HAVING count(*) > 0
"""

RECONCILED_PREDICTIONS = f"""
WITH {FEED}
SELECT file_id, line_no, r.game_name, r.platform, r.genre, r.global_sales AS real_sales,
       r.transaction_time, count(scored_at) AS copies,
       first(ai_prediction ORDER BY scored_at, ai_prediction) FILTER (isfinite(ai_prediction))
           AS kept_prediction
FROM scorable AS r LEFT JOIN scored_feed USING (file_id, line_no) GROUP BY ALL
"""

HOURLY_BACKLOG = """
WITH spans AS (
    SELECT arrived_at, greatest(arrived_at, min(scored_at)) AS scored_at
    FROM sale_feed JOIN scored_feed USING (file_id, line_no) GROUP BY file_id, line_no, arrived_at
), waits AS (
    SELECT date_trunc('hour', arrived_at)::TIMESTAMP AS hour_start,
           date_diff('microsecond', arrived_at, scored_at) / 1e6 AS wait
    FROM spans
), changes AS (
    SELECT arrived_at AS instant, 1 AS change FROM spans
    UNION ALL SELECT scored_at, -1 FROM spans
    UNION ALL SELECT hour_start, 0 FROM waits
), peaks AS (
    SELECT date_trunc('hour', instant)::TIMESTAMP AS hour_start, max(backlog)::BIGINT AS peak
    FROM (SELECT instant, sum(change) OVER (ORDER BY instant) AS backlog FROM changes) GROUP BY ALL
)
SELECT hour_start, count(*) AS records, count(*) FILTER (wait > 5) AS slow,
       avg(wait) AS mean_wait, max(wait) AS max_wait, max(peak) AS peak_backlog
FROM waits JOIN peaks USING (hour_start) GROUP BY hour_start
"""
