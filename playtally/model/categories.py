"""Index encoding for the genre, platform and publisher features.

The indexes match those of MLlib's ``StringIndexer`` with ``handleInvalid="keep"``. That class holds
every label in a single process's memory and embeds them in every query plan. This module stores
the labels in a DataFrame instead, so it scales to any cardinality.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, octet_length, when

from playtally.operators.lookups import join_lookup
from playtally.operators.ordering import with_row_index
from playtally.schemas import CATEGORICAL_COLUMNS

INDEX_COLUMNS = tuple(f"{category}_idx" for category in CATEGORICAL_COLUMNS)

# The entries of the feature vector, in order.
FEATURE_COLUMNS = (*INDEX_COLUMNS, "year_value")

LABELS_SCHEMA = "feature string, label string, idx int, n_rows bigint"

# Per-label overhead in a join's hash table, excluding the label text.
_BYTES_PER_LABEL = 64


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot feature columns into rows of ``feature`` (column name) and ``label`` (string value)."""
    value_columns = [col(name).cast("string").alias(name) for name in features]
    return df.unpivot(list(id_columns), value_columns, "feature", "label")


@dataclass(frozen=True)
class CategoryIndex:
    """A mapping from each categorical value seen in training to its index.

    ``sizes`` holds each category's cardinality, which is also the index used for unseen values.
    ``table_bytes`` holds the measured size of each lookup table and determines the join strategy.
    """

    labels: DataFrame
    sizes: Mapping[str, int]
    table_bytes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, weight: str | None = None) -> CategoryIndex:
        """Index each category's values from 0 by descending frequency, breaking ties by code point."""
        n_rows = (col(weight) if weight else lit(1)).alias("n_rows")
        counts = unpivot_features(df, CATEGORICAL_COLUMNS, n_rows).groupBy(
            "feature", "label"
        )
        counts = counts.agg(F.sum("n_rows").alias("n_rows"))
        ranked_df = with_row_index(counts, ["feature", desc("n_rows"), "label"])

        sizes, table_bytes, offsets = (
            dict.fromkeys(CATEGORICAL_COLUMNS, 0) for _ in range(3)
        )
        agg_exprs = [
            count("*"),
            F.sum(octet_length("label") + _BYTES_PER_LABEL),
            F.min("pos"),
        ]
        for category, *stats in ranked_df.groupBy("feature").agg(*agg_exprs).collect():
            sizes[category], table_bytes[category], offsets[category] = stats

        offset = coalesce(
            *[when(col("feature") == name, n) for name, n in offsets.items()]
        )
        idx = (col("pos") - offset).cast("int").alias("idx")
        return cls(
            ranked_df.select("feature", "label", idx, "n_rows"), sizes, table_bytes
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``FEATURE_COLUMNS`` to a batch or streaming DataFrame without dropping rows."""
        for category, index_column in zip(CATEGORICAL_COLUMNS, INDEX_COLUMNS):
            size = self.sizes[category]
            lookup_df = self.labels.filter(col("feature") == category)
            lookup_df = lookup_df.select(
                col("label").alias(category), col("idx").alias("_idx")
            )
            # Nominal metadata makes MLlib split on sets of values rather than on a threshold.
            metadata = {
                "ml_attr": {
                    "type": "nominal",
                    "name": index_column,
                    "num_vals": size + 1,
                }
            }
            index = coalesce("_idx", lit(size)).cast("double")
            df = join_lookup(
                df, lookup_df, category, self.table_bytes[category]
            ).select(*df.columns, index.alias(index_column, metadata=metadata))
        return df.withColumn("year_value", col("release_year").cast("double"))

    def is_unseen(self, *categories: str) -> Column:
        """Return a predicate matching encoded rows with an unseen value in any of ``categories``."""
        conditions = [col(f"{name}_idx") == self.sizes[name] for name in categories]
        return reduce(operator.or_, conditions)


def with_feature_vector(encoded_df: DataFrame) -> DataFrame:
    """Add the model's input vector as ``features``. A null year causes an error."""
    return VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(encoded_df)
