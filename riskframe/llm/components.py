"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import written


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hang neighbours of each node on the smallest node around it.

    With ``larger_only`` the neighbours above the node move, otherwise those
    below it and the node itself. Both keep the components as they are.
    """
    if larger_only:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    smallest = around.groupBy("a").agg(F.min("b").alias("low"))
    joined = around.join(smallest, "a").withColumn("low", F.least("a", "low"))
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(joined.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``(node, component)`` for the nodes that have an edge to another
    node. Alternates two contractions until nothing moves; the number of rounds
    grows with the logarithm of the longest chain. Each round is written to
    shared storage. Self-links and repeated edges are ignored.
    """
    current = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "component-edges")
    state = None
    while True:
        summary = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = summary
        current = written(_toward_smallest(_toward_smallest(current, True), False), "component-edges")
