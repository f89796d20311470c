"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each pass hangs a node's larger neighbours, then all its smaller ones, on the smallest
    neighbour. Links never grow in number; passes grow with the logarithm of a component's
    diameter. Each pass is checkpointed, so a lost executor costs at most one pass. Links are joined
    by sorting, never by a broadcast, which would gather them on the driver.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _summary(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.hint("merge").join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        # Here a > b always, so the smallest neighbour is the root of all.
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.hint("merge").join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        edges = small.checkpoint()
        before, state = state, _summary(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _summary(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
