"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.llm.storage import saved


def _nearest(edges: DataFrame) -> DataFrame:
    """(a, b, low): every edge with the smallest neighbour of ``a``."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a")


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node, which hangs on none."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("low"))
    return nodes.where("ups > 1 or (ups = 1 and low = 0)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Alternates the large-star and small-star steps, which hang each node on
    the smallest neighbour it knows; the number of steps grows with the
    logarithm of the longest path. Returns (node, component). Nodes without
    an edge to another node are not in the result; null ends are ignored.
    """
    edges = saved(edges.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while not _is_settled(edges):
        large = (_nearest(edges.union(edges.select("b", "a"))).where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")))
        small = _nearest(large).select(F.inline(F.array(F.struct("a", F.col("low").alias("b")),
                                                        F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        edges = saved(small.where("a > b").distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
