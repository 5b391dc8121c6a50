"""Ordered scans within keys that stay balanced when one key is hot.

Sequential rules (stock handed out in order, the state before each event)
need, for every row, something about the rows before it in its key. A plain
window puts a whole key into one task, so a key holding a third of the rows
stalls the job. These helpers also split each key by a coarse ``split``
column that never decreases along the order (such as the event day): each
(key, split) group is scanned on its own, and a small per-(key, split)
summary carries the state in from earlier splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

ColumnLike = str | Column
_BEFORE = (Window.unboundedPreceding, -1)


def _prep(df: DataFrame, keys: Sequence[str], split: Column) -> DataFrame:
    """Deal rows out by (key, split). Without this, rows that come from a join
    on the key alone would stay together for the scan."""
    return df.withColumn("_split", split).repartition(*keys, "_split")


def _join_back(rows: DataFrame, summary: DataFrame, parts: Sequence[str],
               how: str = "inner") -> DataFrame:
    """Join a per-(key, split) summary back to the rows; null keys match
    null keys, so rows with a null key are scanned like any other key."""
    renamed = summary.select(*[F.col(c).alias(f"_r_{c}") if c in parts else F.col(c)
                               for c in summary.columns])
    cond = None
    for c in parts:
        term = rows[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return rows.join(renamed, cond, how).drop(*[f"_r_{c}" for c in parts])


def keyed_positions(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                    split: Column, name: str = "pos") -> DataFrame:
    """1-based position of each row within ``keys`` along ``order``."""
    d = _prep(df, keys, split)
    parts = [*keys, "_split"]
    local = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
    counts = d.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *parts,
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_split")
                                    .rowsBetween(*_BEFORE)), F.lit(0)).alias("_offset"))
    return (_join_back(d.withColumn("_local", local), offsets, parts)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_split", "_local", "_offset"))


def prefix_sum(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
               split: Column, value: Column, name: str,
               inclusive: bool = False) -> DataFrame:
    """Sum of ``value`` over the rows before each row (and the row itself when
    ``inclusive``) within ``keys``; 0 when there are none."""
    d = _prep(df, keys, split).withColumn("_v", F.coalesce(value, F.lit(0)))
    parts = [*keys, "_split"]
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    local = F.coalesce(F.sum("_v").over(Window.partitionBy(*parts).orderBy(*order)
                                        .rowsBetween(*frame)), F.lit(0))
    sums = d.groupBy(*parts).agg(F.sum("_v").alias("_s"))
    offsets = sums.select(
        *parts,
        F.coalesce(F.sum("_s").over(Window.partitionBy(*keys).orderBy("_split")
                                    .rowsBetween(*_BEFORE)), F.lit(0)).alias("_offset"))
    return (_join_back(d.withColumn("_local", local), offsets, parts)
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_split", "_local", "_offset", "_v"))


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                split: Column, value: Column, name: str) -> DataFrame:
    """Last non-null ``value`` strictly before each row within ``keys``
    (null when there is none). ``order`` names columns."""
    d = _prep(df, keys, split).withColumn("_v", value)
    parts = [*keys, "_split"]
    local = F.last("_v", ignorenulls=True).over(
        Window.partitionBy(*parts).orderBy(*order).rowsBetween(*_BEFORE))
    pos = F.struct(*order)
    # Every (key, split) group gets a summary row, also those without a value,
    # so rows of such groups still receive the carry from earlier splits.
    tails = d.groupBy(*parts).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), pos)).alias("_tail"))
    carried = tails.select(
        *parts,
        F.last("_tail", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy("_split").rowsBetween(*_BEFORE)).alias("_carry"))
    return (_join_back(d.withColumn("_local", local), carried, parts, "left")
            .withColumn(name, F.coalesce("_local", "_carry"))
            .drop("_split", "_local", "_carry", "_v"))
