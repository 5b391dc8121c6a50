"""Ranks, bounded top-k and gap-free positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

ColumnLike = str | Column


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike],
                n: int | None = None, name: str = "rank") -> DataFrame:
    """SQL ``rank()`` within ``by``: ties share a rank and leave gaps. With
    ``n``, keep ``rank <= n`` (a group may return more than ``n`` rows); the
    filter next to the window lets Spark cut each group map-side."""
    out = df.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(*order)))
    return out.filter(F.col(name) <= n) if n is not None else out


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike],
                    k: int, name: str = "rank") -> DataFrame:
    """At most ``k`` rows per group by a total ``order`` (include a unique
    tie-break). Spark plans a partial group limit before the shuffle, so a hot
    group only ever ships ``k`` rows per map task."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def global_positions(df: DataFrame, order: Sequence[ColumnLike],
                     name: str = "pos") -> DataFrame:
    """Gap-free 1-based position of every row in a total ``order``, without
    moving all rows to one task.

    Rows are range-partitioned on the order, the bucketed result is
    checkpointed (so bucket ids are stable), numbered within buckets, and
    shifted by the row counts of all earlier buckets. Only the per-bucket
    counts (one row per shuffle partition) are gathered in one place.
    """
    bucketed = (df.repartitionByRange(*order)
                .withColumn("_bucket", F.spark_partition_id())
                .checkpoint())
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (bucketed.withColumn("_local", local)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))
