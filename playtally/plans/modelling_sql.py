"""DuckDB reference queries for the ``modelling`` results that need no fitted model."""

from collections.abc import Sequence

from playtally.plans.shared_sql import FEED, LISTINGS
from playtally.schemas import CATEGORICAL_COLUMNS, MODEL_INPUTS


def _unpivot_features(table: str, features: Sequence[str]) -> str:
    selects = [
        f"SELECT '{c}' AS feature, {c}::VARCHAR AS label, * FROM {table}"
        for c in features
    ]
    return f"({' UNION ALL '.join(selects)})"


LABELS = f"""{LISTINGS}, label_index AS (
    SELECT feature, label,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::INTEGER
               AS idx,
           count(*) AS n_rows
    FROM {_unpivot_features("training", CATEGORICAL_COLUMNS)} GROUP BY feature, label
)"""

FEATURES = (
    "".join(
        f"""coalesce((SELECT idx FROM label_index WHERE feature = '{name}' AND label = {name}),
                 (SELECT count(*) FROM label_index WHERE feature = '{name}'))::DOUBLE AS {name}_idx,
    """
        for name in CATEGORICAL_COLUMNS
    )
    + "release_year::DOUBLE AS year_value"
)

CATEGORY_INDEX = f"WITH {LABELS} SELECT * FROM label_index"

TRAINING_FEATURES = f"""
WITH {LABELS} SELECT game_rank, {FEATURES}, global_sales AS label FROM training
"""

UNSEEN_LABELS = f"""
WITH {LABELS}, {FEED}
SELECT feature, label, count(*) AS records, count(DISTINCT game_rank) AS games,
       min(arrived_at) AS first_arrival
FROM {_unpivot_features("scorable", CATEGORICAL_COLUMNS)} ANTI JOIN label_index USING (feature, label)
GROUP BY feature, label
"""

DAILY_DRIFT = f"""
WITH {LISTINGS}, {FEED}, live AS (
    SELECT arrival_day, feature, label, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY arrival_day, feature) AS live_share
    FROM {_unpivot_features("scorable", MODEL_INPUTS)} GROUP BY arrival_day, feature, label
), trained AS (
    SELECT feature, label, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS trained_share
    FROM {_unpivot_features("training", MODEL_INPUTS)} GROUP BY feature, label
), expected AS (
    SELECT * FROM trained JOIN (SELECT DISTINCT arrival_day, feature FROM live) USING (feature)
)
SELECT arrival_day, feature, sum(n)::BIGINT AS records,
       coalesce(sum(n) FILTER (trained_share IS NULL), 0) / sum(n) AS unseen_share,
       CASE WHEN count(trained_share) > 0
            THEN sum(abs(coalesce(live_share, 0) - coalesce(trained_share, 0))) / 2 END AS distance
FROM live FULL JOIN expected USING (arrival_day, feature, label)
GROUP BY ALL
"""

ENCODED_FEED_INPUTS = f"""
WITH {LABELS}, {FEED}, inputs AS (
    SELECT {", ".join(MODEL_INPUTS)}, count(*) AS records FROM scorable GROUP BY ALL
)
SELECT * EXCLUDE (year_value) FROM (SELECT *, {FEATURES} FROM inputs)
"""
