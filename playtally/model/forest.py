"""A random forest that predicts sales from genre, platform, publisher and release year."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
)

from playtally.errors import ModelNotFoundError, NoTrainingRowsError
from playtally.functions.sales import sum_sales
from playtally.model.categories import (
    FEATURE_COLUMNS,
    LABELS_SCHEMA,
    CategoryIndex,
    with_feature_vector,
)
from playtally.model.pruning import prune_forest
from playtally.schemas import TRAINING_COLUMNS
from playtally.session import run_concurrently
from playtally.storage.commits import VersionedFolder
from playtally.storage.folders import Location, materialize

# Default random forest hyperparameters.
NUM_TREES = 50
MAX_DEPTH = 5

SEED = 42

# Number of bins for a feature's candidate splits; raised if a category has more values than this.
MAX_BINS = 2000

# With 50 trees, a task reads about 850 bytes per example for each tree level.
_EXAMPLES_PER_TASK = 250_000


class SalesSummary(NamedTuple):
    """Summary statistics of the sales in a model's training data."""

    rows: int
    mean: float
    lowest: float
    highest: float


@dataclass(frozen=True)
class TrainingSet:
    """A fitted category index and one encoded training example per complete listing."""

    index: CategoryIndex
    examples: DataFrame
    sales: SalesSummary

    @classmethod
    def of(cls, df: DataFrame) -> TrainingSet:
        """Build a training set in one scan of ``df``; raise ``NoTrainingRowsError`` if it is empty."""
        sales = col("global_sales")
        copies = col("copies")
        counts_df = materialize(
            df.groupBy(*TRAINING_COLUMNS).agg(count("*").alias("copies"))
        )
        mean = sum_sales(sales * copies) / F.sum(copies)
        summary_df = counts_df.agg(F.sum(copies), mean, F.min(sales), F.max(sales))
        summary, index = run_concurrently(
            df.sparkSession,
            summary_df.first,
            lambda: CategoryIndex.fit(counts_df, weight="copies"),
        )
        if not summary[0]:
            raise NoTrainingRowsError(
                f"No row has all of {', '.join(TRAINING_COLUMNS)}."
            )
        return cls(
            index,
            _expand_examples(index.encode(counts_df), summary[0]),
            SalesSummary(*summary),
        )

    def fit(
        self, depth: int = MAX_DEPTH, trees: int = NUM_TREES, seed: int = SEED
    ) -> SalesModel:
        """Fit a random forest with enough bins for every categorical value to keep its own index."""
        regressor = RandomForestRegressor(
            numTrees=trees,
            maxDepth=depth,
            maxBins=max(MAX_BINS, max(self.index.sizes.values()) + 1),
            weightCol="weight",
            cacheNodeIds=True,
            seed=seed,
        )
        forest = regressor.fit(self.examples)
        if self._has_empty_tree(forest):
            forest = regressor.setBootstrap(False).fit(self.examples)
        return SalesModel(self.index, forest, self.sales)

    def fit_depths(self, depths: Sequence[int]) -> dict[int, SalesModel]:
        """Return a model per depth by fitting the deepest forest once and pruning it."""
        if not depths:
            return {}
        *pruned_depths, max_depth = sorted(set(depths))
        forests = {max_depth: self.fit(max_depth).forest}
        forests |= prune_forest(
            self.examples.sparkSession, forests[max_depth], pruned_depths
        )
        return {
            depth: SalesModel(self.index, forests[depth], self.sales)
            for depth in depths
        }

    def _has_empty_tree(self, forest: RandomForestRegressionModel) -> bool:
        """Return whether any tree was fitted on an empty bootstrap sample.

        This can happen on very small datasets. Such a tree predicts 0 regardless of the labels.
        """
        dummy_features = Vectors.zeros(len(FEATURE_COLUMNS))
        return not self.sales.lowest <= 0 <= self.sales.highest and any(
            tree.numNodes == 1 and tree.predict(dummy_features) == 0
            for tree in forest.trees
        )


@dataclass(frozen=True)
class SalesModel:
    """A category index and a random forest that together score rows from the four raw inputs.

    ``version`` starts at 1 and increments with each save to a location; it is None before saving.
    """

    index: CategoryIndex
    forest: RandomForestRegressionModel
    sales: SalesSummary
    version: int | None = None

    @staticmethod
    def fit(df: DataFrame, depth: int = MAX_DEPTH) -> SalesModel:
        """Fit a model on complete listings; raise ``NoTrainingRowsError`` if there are none."""
        return TrainingSet.of(df).fit(depth)

    @staticmethod
    def is_saved(root: Location) -> bool:
        """Return whether a saved model exists at ``root``."""
        return VersionedFolder(root).newest() is not None

    @classmethod
    def load(cls, root: Location) -> SalesModel:
        """Load the latest model saved at ``root``; raise ``ModelNotFoundError`` if there is none."""
        latest_version = VersionedFolder(root).newest()
        if latest_version is None:
            raise ModelNotFoundError(
                f"No sales model is saved at {root.uri}. Train one first."
            )
        folder = root / latest_version.name
        metadata = json.loads((folder / "model.json").read_bytes())
        labels_df = root.spark.read.schema(LABELS_SCHEMA).parquet(
            (folder / "labels").uri
        )
        index = CategoryIndex(labels_df, metadata["sizes"], metadata["table_bytes"])
        reader = RandomForestRegressionModel.read().session(root.spark)
        forest = reader.load((folder / "forest").uri)
        return cls(
            index, forest, SalesSummary(**metadata["sales"]), latest_version.number
        )

    def save(self, root: Location) -> None:
        """Save the model as a new version. Readers see the previous one until it is committed."""
        metadata = {
            "sizes": self.index.sizes,
            "table_bytes": self.index.table_bytes,
            "sales": self.sales._asdict(),
        }
        with VersionedFolder(root).commit() as folder:
            (folder / "model.json").write_bytes(json.dumps(metadata).encode())
            run_concurrently(
                root.spark,
                lambda: self.forest.write()
                .session(root.spark)
                .save((folder / "forest").uri),
                lambda: self.index.labels.write.parquet((folder / "labels").uri),
            )

    def transform(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add feature and prediction columns to a batch or streaming DataFrame of scorable rows."""
        features_df = with_feature_vector(self.index.encode(df))
        predictions_df = self.forest.transform(features_df).drop("features")
        return predictions_df.withColumnRenamed(
            self.forest.getPredictionCol(), output_column
        )


def _expand_examples(counts_df: DataFrame, n_rows: int) -> DataFrame:
    """Expand aggregated rows into one training example per occurrence.

    MLlib samples by partition and position, so the partitioning and row order depend only on the
    data and the core count. Duplicates are shuffled as counts, and frequent rows are salted to
    avoid skew. Larger inputs produce more tasks per core rather than larger tasks.
    """
    spark = counts_df.sparkSession
    copies = col("copies")
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(n_rows / (n_cores * _EXAMPLES_PER_TASK))
    n_salts = floor(sqrt(copies))
    partition_keys = [*FEATURE_COLUMNS, "global_sales", "part"]
    salted_df = (
        counts_df.withColumn("part", explode(sequence(lit(0), n_salts - 1)))
        .select(
            *partition_keys,
            floor((copies + col("part")) / n_salts).cast("int").alias("copies"),
        )
        .repartition(n_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys)
    )
    examples_df = with_feature_vector(salted_df).select(
        "features",
        col("global_sales").alias("label"),
        explode(array_repeat(lit(1.0), copies)).alias("weight"),
    )
    # MLlib needs as many examples as indexes, including the unseen index, so add a zero-weight row.
    zeros = dict.fromkeys([*FEATURE_COLUMNS, "label", "weight"], lit(0.0))
    padding_df = with_feature_vector(spark.range(1, numPartitions=1).withColumns(zeros))
    return examples_df.union(padding_df.select(examples_df.columns))
