"""Ridge regression with one effect per genre, platform and publisher, plus a year trend.

Fitting one-hot columns directly takes hundreds of passes, or memory that is quadratic in the
number of publishers. However, each row has only one publisher, so given all other coefficients a
publisher's effect is its regularised mean residual. Substituting that leaves a small linear
system, whose entries Spark aggregates in one pass. The solution is exact, and the
highest-cardinality category is never collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import StructType

from playtally.errors import ModelSolverError
from playtally.functions.sales import sum_sales
from playtally.model.categories import INDEX_COLUMNS, CategoryIndex
from playtally.schemas import CATEGORICAL_COLUMNS, MODEL_INPUTS
from playtally.storage.folders import materialize
from playtally.storage.tables import create_empty_df

PENALTY = 0.001

# The year trend is measured in decades relative to this year.
BASE_YEAR = 2000

# Tolerance for coefficient error, estimated from the residual of the normal equations.
_MAX_ERROR = 1e-6

_EFFECTS_SCHEMA = (
    "term string, label string, coefficient double, n_rows bigint, rmse double"
)


def fit_linear_effects(df: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit coefficients that minimise mean squared error plus ``penalty`` times their squared L2 norm.

    The intercept is not penalised. Every output row includes the training ``rmse``. Raises
    ``ModelSolverError`` if the normal equations are singular or cannot be solved accurately.
    """
    spark = df.sparkSession
    sales = col("global_sales")
    # For rows with equal inputs, count, mean and variance are sufficient to compute squared error.
    stats_df = materialize(
        df.groupBy(*MODEL_INPUTS).agg(
            count("*").alias("games"),
            (sum_sales(sales) / count("*")).alias("mean"),
            var_pop(sales).alias("variance"),
        )
    )
    (n_rows,) = stats_df.agg(F.sum("games")).first()
    if not n_rows:
        return create_empty_df(spark, StructType.fromDDL(_EFFECTS_SCHEMA))

    index = CategoryIndex.fit(stats_df, "games")
    terms = _TermIndex(index)
    scaled_penalty = penalty * n_rows
    inputs_df = materialize(
        index.encode(stats_df).select(
            *[col(name).cast("int") for name in INDEX_COLUMNS],
            ((col("year_value") - BASE_YEAR) / 10).alias("decades"),
            "games",
            "mean",
            "variance",
        )
    )
    solution = _solve_normal_equations(inputs_df, terms, scaled_penalty)
    intercept, slope = solution[:2].tolist()

    effects = {}
    residuals_df = inputs_df.withColumn(
        "residual", col("mean") - intercept - slope * col("decades")
    )
    for category, start in terms.starts.items():
        size = index.sizes[category]
        join_key = f"{category}_idx"
        data = {
            join_key: np.arange(size, dtype="int32"),
            "coefficient": solution[start : start + size],
        }
        effects[category] = spark.createDataFrame(pa.table(data))
        residuals_df = residuals_df.join(effects[category], join_key)
        residuals_df = residuals_df.withColumn(
            "residual", col("residual") - col("coefficient")
        )
        residuals_df = residuals_df.drop("coefficient")
    effects[terms.widest] = _fit_widest_category_effects(
        residuals_df, f"{terms.widest}_idx", scaled_penalty
    )
    (rmse,) = effects[terms.widest].agg(sqrt(F.sum("squares") / n_rows)).first()

    global_terms = {
        "term": ["intercept", "release_year"],
        "coefficient": [intercept, slope],
    }
    result_df = spark.createDataFrame(pa.table(global_terms))
    result_df = result_df.withColumns(
        {"label": lit(""), "n_rows": lit(n_rows).cast("bigint")}
    )
    for category, effects_df in effects.items():
        labels_df = index.labels.filter(col("feature") == category)
        labelled_df = labels_df.join(effects_df, col("idx") == col(f"{category}_idx"))
        result_df = result_df.union(
            labelled_df.select("feature", "coefficient", "label", "n_rows")
        )
    return result_df.select(
        "term", "label", "coefficient", "n_rows", lit(rmse).alias("rmse")
    )


class _TermIndex:
    """Positions in the reduced system: intercept, slope, then the two lower-cardinality categories."""

    def __init__(self, index: CategoryIndex):
        first, second, self.widest = sorted(CATEGORICAL_COLUMNS, key=index.sizes.get)
        self.starts = {first: 2, second: 2 + index.sizes[first]}
        self.count = self.starts[second] + index.sizes[second]


def _fit_widest_category_effects(
    residuals_df: DataFrame, group_key: str, scaled_penalty: float
) -> DataFrame:
    """Compute each label's regularised mean residual and its remaining sum of squared errors."""
    games = col("games")
    residual = col("residual")
    residual_sum = F.sum(games * residual)
    effect = residual_sum / (F.sum(games) + scaled_penalty)
    squared_error = F.sum(games * (col("variance") + residual**2))
    squared_error = squared_error - 2 * effect * residual_sum + F.sum(games) * effect**2
    return materialize(
        residuals_df.groupBy(group_key).agg(
            effect.alias("coefficient"),
            greatest(squared_error, lit(0.0)).alias("squares"),
        )
    )


def _solve_normal_equations(
    inputs_df: DataFrame, terms: _TermIndex, scaled_penalty: float
) -> np.ndarray:
    """Solve the normal equations, eliminating the highest-cardinality category by Schur complement.

    The target (sales) is placed after the last term, so one augmented matrix holds both sides of
    the equations.
    """
    label_positions = [
        col(f"{category}_idx") + start for category, start in terms.starts.items()
    ]
    vectors_df = inputs_df.select(
        col(f"{terms.widest}_idx").alias("group"),
        col("games").cast("double").alias("weight"),
        array(lit(0), lit(1), *label_positions, lit(terms.count)).alias("position"),
        array(lit(1.0), "decades", lit(1.0), lit(1.0), "mean").alias("value"),
    )
    group_size = F.sum(when(col("position") == 0, col("value")))
    group_sums_df = (
        vectors_df.select("group", "weight", inline(arrays_zip("position", "value")))
        .groupBy("group", "position")
        .agg(F.sum(col("weight") * col("value")).alias("value"))
        .groupBy("group")
        .agg(
            (-1 / (group_size + scaled_penalty)).alias("weight"),
            collect_list(struct("position", "value")).alias("entries"),
        )
        .select("weight", "entries.position", "entries.value")
    )
    moments = _sum_outer_products(
        vectors_df.drop("group").union(group_sums_df), terms.count + 1
    )
    matrix = moments[:-1, :-1] + np.diag([0.0] + [scaled_penalty] * (terms.count - 1))
    try:
        solution = np.linalg.solve(matrix, moments[:-1, -1])
        error = np.linalg.solve(matrix, matrix @ solution - moments[:-1, -1])
    except np.linalg.LinAlgError as exc:
        raise ModelSolverError("The linear model has no single best fit.") from exc
    if not np.abs(error).max() <= _MAX_ERROR * max(1.0, np.abs(solution).max()):
        raise ModelSolverError(
            "The linear model cannot be solved accurately on these sales."
        )
    return solution


def _sum_outer_products(vectors_df: DataFrame, dimension: int) -> np.ndarray:
    """Return the sum of ``weight * v * v.T`` over sparse vectors as a dense matrix."""
    entries = explode(arrays_zip("position", "value"))
    cells = (
        vectors_df.withColumn("row", entries)
        .withColumn("column", entries)
        .groupBy(col("row.position").alias("i"), col("column.position").alias("j"))
        .agg(F.sum(col("weight") * col("row.value") * col("column.value")).alias("sum"))
        .toArrow()
    )
    matrix = np.zeros((dimension, dimension))
    matrix[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["sum"].to_numpy()
    return matrix
