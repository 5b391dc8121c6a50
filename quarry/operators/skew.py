"""Hot keys: salted two-stage aggregation, and joins that broadcast only the
hottest keys or deal them out in slices.

Spark already combines sums and counts map-side, so a hot key costs little
there. What a hot key breaks is work that cannot be pre-combined — exact
distinct counts, per-key collections, and sort-merge joins — where every
row of the key meets in one task. These operators split that work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from quarry.operators.sizing import broadcast_if_small


def salted_distinct_count(df: DataFrame, keys: Sequence[str], col: str, salts: int = 64,
                          name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null ``col`` values per key. The salt is
    a hash of the value itself, so each salt holds a disjoint slice of a
    key's values: distinct counts per (key, salt) are computed in parallel
    and simply added."""
    salt = F.pmod(F.xxhash64(F.col(col)), F.lit(salts)).alias("_salt")
    partial = (df.filter(F.col(col).isNotNull()).select(*keys, col, salt)
               .groupBy(*keys, "_salt").agg(F.count_distinct(col).alias("_d")))
    return partial.groupBy(*keys).agg(F.sum("_d").cast("long").alias(name))


def salted_count(df: DataFrame, keys: Sequence[str], salt_by: Column, salts: int = 64,
                 name: str = "count") -> DataFrame:
    """Rows per key, counted per (key, salt) first and then merged; the salt
    comes from ``salt_by`` (any column spreading a key's rows)."""
    salt = F.pmod(F.xxhash64(salt_by), F.lit(salts)).alias("_salt")
    partial = df.select(*keys, salt).groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(*keys).agg(F.sum("_n").cast("long").alias(name))


def hot_keys(df: DataFrame, keys: Sequence[str], k: int) -> list[tuple]:
    """The ``k`` most frequent key tuples (a bounded top-k; only ``k`` rows
    reach the driver)."""
    top = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.desc("_n"), *keys).limit(k).collect())
    return [tuple(r[c] for c in keys) for r in top]


def skew_join(big: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner",
              hot: int = 16) -> DataFrame:
    """The same rows as ``big.join(other, on, how)`` (inner or left): rows of
    the ``hot`` most frequent keys of ``big`` join a broadcast copy of the
    matching ``other`` rows (when that slice is small enough), the rest join
    by shuffle, and the two results are unioned."""
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    keys = hot_keys(big, on, hot)
    if not keys:
        return big.join(other, list(on), how)
    is_hot = F.lit(False)
    for values in keys:
        match = F.lit(True)
        for c, v in zip(on, values):
            match = match & F.col(c).eqNullSafe(F.lit(v))
        is_hot = is_hot | match
    hot_side = broadcast_if_small(other.filter(is_hot))
    hot_part = big.filter(is_hot).join(hot_side, list(on), how)
    cold_part = big.filter(~is_hot).join(other.filter(~is_hot), list(on), how)
    return hot_part.unionByName(cold_part)


def spread_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str,
                how: str = "inner", slices: int = 256) -> DataFrame:
    """The same rows as ``rows.join(lookup, on, how)`` (inner or left), for a
    ``lookup`` with few rows per key and any size. A key's rows are dealt into
    slices by the column ``spread_by``. The lookup first joins the slices that
    exist, at most ``slices`` per key, and these rows then join slice by
    slice, so a key with a third of all rows is spread over many tasks."""
    if how not in ("inner", "left"):
        raise ValueError("spread_join supports inner and left joins")
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(slices)))
    found = sliced.select(*on, "_slice").distinct().join(lookup, list(on))
    return sliced.join(found, [*on, "_slice"], how).drop("_slice")
