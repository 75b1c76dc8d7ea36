"""DuckDB reference queries for the ``replay`` jobs."""

from playtally.plans.shared_sql import LISTINGS

SAMPLES = f"""
WITH {LISTINGS}
SELECT seed,
       row_number() OVER (PARTITION BY seed
                          ORDER BY md5(seed || ':' || game_rank), game_rank)::INTEGER AS pos,
       * EXCLUDE (seed)
FROM (SELECT unnest(range(42, 54))::INTEGER AS seed, * FROM training) QUALIFY pos <= 10
"""


def _build_chunks_query(order: str) -> str:
    return f"""
    WITH {LISTINGS}
    SELECT n // 10 + 1 AS chunk_no, (n % 10 + 1)::INTEGER AS pos, * EXCLUDE (n),
           strftime(TIMESTAMP '2025-05-01' + to_seconds(n // 10 * 5), '%Y-%m-%d %H:%M:%S')
               AS transaction_time
    FROM (SELECT row_number() OVER (ORDER BY {order}) - 1 AS n, * FROM training)
    """


CHUNKS = _build_chunks_query("game_rank")

SHUFFLED_CHUNKS = _build_chunks_query("md5('42:' || game_rank), game_rank")

_SINGLE_LINE_TEXT_COLUMNS = ", ".join(
    rf"regexp_replace({name}, '[\r\n]', ' ', 'g') AS {name}"
    for name in ("game_name", "platform", "genre", "publisher")
)

PUBLISHED_RECORDS = f"""
WITH {LISTINGS}
SELECT * REPLACE ({_SINGLE_LINE_TEXT_COLUMNS}), '2025-05-01 00:00:00' AS transaction_time FROM training
"""
