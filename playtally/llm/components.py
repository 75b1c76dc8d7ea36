"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from playtally.storage.folders import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node reachable via edges ``(a, b)``.

    The minimum node of each component is omitted from the result. Edges point from larger to
    smaller nodes. Each iteration advances a node's edge to its minimum parent by one hop (pointer
    jumping) and attaches its other parents to the same target. The edge count never grows, and the
    graph converges to one star per component.
    """
    edges = materialize(
        input_edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .distinct()
    )
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        grandparents = min_parents.select(
            col("node").alias("lowest"), col("lowest").alias("beyond")
        )
        source = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("parent")
        )
        target = coalesce("beyond", "lowest")
        edges = materialize(
            edges.join(min_parents, "node")
            .join(grandparents, "lowest", "left")
            .select(source.alias("node"), target.alias("target"), "parent")
            .groupBy("node", "target")
            .agg(bool_or(col("target") != col("parent")).alias("moved"))
            .withColumnRenamed("target", "parent")
        )
        if not edges.agg(bool_or("moved")).first()[0]:
            return edges.select("node", col("parent").alias("component"))
