"""Prune a fitted random forest to shallower depths.

MLlib grows trees level by level, and no split depends on the levels below it. The top levels of a
forest therefore form a valid random forest on the same data, so no retraining is needed.
"""

from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from playtally.storage.folders import resolve_job_folder
from playtally.storage.tables import create_small_df

# Sentinel child ID that marks a leaf node in a saved model.
_NO_CHILD = -1


def prune_forest(
    spark: SparkSession, forest: RandomForestRegressionModel, depths: Sequence[int]
) -> dict[int, RandomForestRegressionModel]:
    """Return the forest pruned to each depth. New leaves predict the mean of their training rows."""
    if not depths:
        return {}
    temp_folder = resolve_job_folder(spark)
    pruned_forests = {}
    model_folder = temp_folder / "forest"
    nodes_folder = temp_folder / "nodes"
    try:
        forest.write().session(spark).save(model_folder.uri)
        (model_folder / "data").move_to(nodes_folder)
        nodes_df = spark.read.parquet(nodes_folder.uri)
        levels_df = broadcast(_compute_node_levels(nodes_df))
        joined_df = nodes_df.withColumn("id", col("nodeData.id")).join(
            levels_df, ["treeID", "id"]
        )
        node = leaf = col("nodeData")
        for child_field in ("leftChild", "rightChild"):
            leaf = leaf.withField(child_field, lit(_NO_CHILD))
        for depth in depths:
            pruned_node = (
                when(col("level") < depth, node).otherwise(leaf).alias("nodeData")
            )
            joined_df.select("treeID", pruned_node).write.parquet(
                (model_folder / "data").uri, mode="overwrite"
            )
            pruned_forests[depth] = (
                RandomForestRegressionModel.read().session(spark).load(model_folder.uri)
            )
        return pruned_forests
    finally:
        temp_folder.remove()


def _compute_node_levels(nodes_df: DataFrame) -> DataFrame:
    """Compute each node's ``level`` (0 at the root). Assumes parents have lower IDs than children."""
    edges_df = nodes_df.select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild"
    )
    levels: dict[tuple[int, int], int] = {}
    for tree, node, *children in sorted(edges_df.collect()):
        level = levels.setdefault((tree, node), 0)
        levels.update(
            {(tree, child): level + 1 for child in children if child != _NO_CHILD}
        )
    rows = [
        {"treeID": tree, "id": node, "level": level}
        for (tree, node), level in levels.items()
    ]
    return create_small_df(nodes_df.sparkSession, "treeID int, id int, level int", rows)
