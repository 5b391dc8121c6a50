"""Groups of rows that links connect, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _roots(parents: DataFrame) -> DataFrame:
    """Lead every node of a forest (node, parent) straight to its root, by
    doubling the length of its step."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        longer = parents.join(above, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"),
                                                              F.col("next").isNotNull().alias("moved")).checkpoint()
        parents = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return parents


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node that ``links`` (a, b) join to a smaller
    one; ``root`` is the smallest node reached.

    In each round every node hangs on its smallest neighbour, trees shrink to
    their roots, and links between trees remain. At least half of the linked
    nodes go each time, so the rounds grow with the logarithm of their number.
    """
    found = None
    while True:
        links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
        if links.isEmpty():
            return found if found is not None else links.toDF("node", "root")
        roots = _roots(links.groupBy("a").agg(F.min("b").alias("parent")).withColumnRenamed("a", "node")).toDF("node", "root")
        if found is None:
            found = roots
        else:
            moved = roots.toDF("root", "above")
            found = found.join(moved, "root", "left").select("node", F.coalesce("above", "root").alias("root")).union(roots).checkpoint()
        for side in ("a", "b"):
            links = links.join(roots.toDF(side, "to"), side, "left").withColumn(side, F.coalesce("to", side)).drop("to")
