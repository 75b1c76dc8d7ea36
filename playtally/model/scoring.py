"""Score live records and listings with the sales model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playtally.functions.missing import finite_or_null
from playtally.model.forest import SalesModel
from playtally.operators.cleaning import get_listings_without_sales, filter_scorable
from playtally.schemas import CATEGORICAL_COLUMNS, MODEL_INPUTS


def score_records(records_df: DataFrame, model: SalesModel) -> DataFrame:
    """Return the scorable records with ``real_sales``, ``ai_prediction`` and ``model_version``.

    Batch and streaming jobs share this function, so they produce the same predictions.
    """
    return model.transform(filter_scorable(records_df), "ai_prediction").withColumns(
        {
            "real_sales": finite_or_null(col("global_sales")),
            "model_version": lit(model.version).cast("int"),
        }
    )


def estimate_gaps(listings_df: DataFrame, model: SalesModel) -> DataFrame:
    """Predict ``estimated_sales`` for listings that are missing only their sales figure.

    ``has_unseen`` flags rows whose genre, platform or publisher was not seen in training.
    """
    return model.transform(
        get_listings_without_sales(listings_df), "estimated_sales"
    ).select(
        "game_rank",
        *MODEL_INPUTS,
        model.index.is_unseen(*CATEGORICAL_COLUMNS).alias("has_unseen"),
        "estimated_sales",
    )
