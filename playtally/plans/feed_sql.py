"""DuckDB reference queries for the jobs in ``feed``."""

from playtally.plans.shared_sql import FEED, HAS_MODEL_INPUTS
from playtally.schemas import CSV_HEADER

# Count unquoted commas. After splitting on quotes, the odd-numbered segments are unquoted.
_SEPARATOR_COUNT = """list_sum(list_transform(
    string_split(line, '"'),
    lambda piece, i: CASE WHEN i % 2 = 1 THEN len(string_split(piece, ',')) - 1 ELSE 0 END))"""

FILE_VALIDATION_RESULTS = rf"""
WITH split AS (
    SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines,
           list_filter(lines[2:], lambda line: line <> '') AS body
    FROM feed_files
), counted AS (
    SELECT *, len(body) AS records,
           len(list_filter(body, lambda line: {_SEPARATOR_COUNT} <> 11)) AS wrong_width
    FROM split
)
SELECT file_id,
       CASE WHEN file_text = '' THEN 'empty'
            WHEN lines[1] <> '{",".join(CSV_HEADER)}' THEN 'bad_header'
            WHEN NOT ends_with(file_text, chr(10)) THEN 'cut'
            WHEN wrong_width > 0 THEN 'bad_lines' ELSE 'ok' END AS status,
       records, wrong_width,
       row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) > 1 AS name_reused,
       row_number() OVER (PARTITION BY file_text ORDER BY arrived_at, file_id) > 1
           AND records > 0 AS resent
FROM counted
"""

ARRIVAL_QUALITY = f"""
WITH {FEED}, delays AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay FROM feed
)
SELECT arrival_day, count(*) AS records, count(DISTINCT file_id) AS files,
       count(*) FILTER (NOT ({HAS_MODEL_INPUTS})) AS unscorable,
       count(*) - count(delay) AS bad_times, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 5) AS late,
       list_sort(list(delay) FILTER (delay IS NOT NULL))[(count(delay) + 1) // 2] AS median_delay,
       max(delay) AS max_delay
FROM delays GROUP BY arrival_day
"""

FREQUENT_PUBLISHERS = f"""
WITH {FEED}
SELECT publisher, count(*) AS records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM scorable GROUP BY publisher QUALIFY records * 100 >= total_records
"""
