"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Each pass hooks every component to its smallest neighbour, shortens the
    resulting chains twice, and contracts the edges to what still crosses
    components.  Chains shrink at least by half each pass, so the number of passes is
    logarithmic; nothing but an emptiness check reaches the driver.
    """
    edges = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not edges.isEmpty():
        # b > a: only the larger end can find a smaller neighbour along an edge
        hooks = edges.groupBy(F.col("b").alias("child")).agg(F.min("a").alias("parent"))
        for _ in range(2):
            up = hooks.select(F.col("child").alias("_c"), F.col("parent").alias("_p"))
            hooks = hooks.join(up, F.col("parent") == F.col("_c"), "left").select("child", F.coalesce("_p", "parent").alias("parent"))
        hooks = staged(hooks, "hooks")
        labels = staged(
            labels.join(hooks, F.col("component") == F.col("child"), "left")
            .select("node", F.coalesce("parent", "component").alias("component")), "labels")
        a = hooks.select(F.col("child").alias("_a"), F.col("parent").alias("_pa"))
        b = hooks.select(F.col("child").alias("_b"), F.col("parent").alias("_pb"))
        moved = (
            edges.join(a, F.col("a") == F.col("_a"), "left").join(b, F.col("b") == F.col("_b"), "left")
            .select(F.coalesce("_pa", "a").alias("a"), F.coalesce("_pb", "b").alias("b")).where("a <> b")
        )
        edges = staged(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    return labels
