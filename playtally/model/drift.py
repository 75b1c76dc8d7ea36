"""Feature drift between the live feed and the model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nvl, when

from playtally.model.categories import CategoryIndex, unpivot_features
from playtally.operators.cleaning import filter_scorable
from playtally.operators.feed import arrival_day
from playtally.schemas import CATEGORICAL_COLUMNS, MODEL_INPUTS
from playtally.storage.folders import materialize


def find_unseen_labels(feed_df: DataFrame, index: CategoryIndex) -> DataFrame:
    """Return the unseen labels in scorable records, with their counts and first arrival times."""
    unseen_columns = {
        name: when(index.is_unseen(name), col(name)) for name in CATEGORICAL_COLUMNS
    }
    unseen_df = index.encode(filter_scorable(feed_df)).filter(
        index.is_unseen(*CATEGORICAL_COLUMNS)
    )
    return (
        unpivot_features(
            unseen_df.withColumns(unseen_columns),
            CATEGORICAL_COLUMNS,
            "game_rank",
            "arrived_at",
        )
        .filter(col("label").isNotNull())
        .groupBy("feature", "label")
        .agg(
            count("*").alias("records"),
            count_distinct("game_rank").alias("games"),
            F.min("arrived_at").alias("first_arrival"),
        )
    )


def compute_daily_drift(feed_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the share of unseen values and the total variation distance per day and feature.

    Both distributions sum to 1, so half their L1 distance equals the sum of the positive
    differences (daily share minus training share). Values absent on a given day therefore need
    no row.
    """
    live_counts_df = materialize(
        unpivot_features(filter_scorable(feed_df), MODEL_INPUTS, arrival_day())
        .groupBy("arrival_day", "feature", "label")
        .agg(count("*").alias("live_rows"))
    )
    training_counts_df = materialize(
        unpivot_features(training_df, MODEL_INPUTS)
        .groupBy("feature", "label")
        .agg(count("*").alias("trained_rows"))
    )
    live_rows = col("live_rows")
    trained_rows = col("trained_rows")
    daily_totals_df = live_counts_df.groupBy("arrival_day", "feature").agg(
        F.sum(live_rows).alias("day_rows")
    )
    training_size = training_counts_df.agg(
        F.sum(trained_rows) / len(MODEL_INPUTS)
    ).scalar()
    share_diff = live_rows / col("day_rows") - nvl(trained_rows, lit(0)) / training_size
    unseen_rows = when(trained_rows.isNull(), live_rows).otherwise(0)
    return (
        live_counts_df.join(training_counts_df, ["feature", "label"], "left")
        .join(daily_totals_df, ["arrival_day", "feature"])
        .withColumn("excess", share_diff)
        .groupBy("arrival_day", "feature")
        .agg(
            F.sum(live_rows).alias("records"),
            (F.sum(unseen_rows) / F.sum(live_rows)).alias("unseen_share"),
            F.sum(when(col("excess") < 0, 0.0).otherwise(col("excess"))).alias(
                "distance"
            ),
        )
    )
