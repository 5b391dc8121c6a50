"""Broadcasts and tasks whose size has a measured bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Bounds under which a lookup side is shipped to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 << 20
# Rows that one task reads in each pass of a model fit.
FIT_ROWS_PER_TASK = 25_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``df`` with a broadcast hint when it holds at most ``max_rows``
    rows and ``max_bytes`` bytes (8 per fixed-width value, the length of
    others as text), else unchanged so the join shuffles. The check reads at
    most ``max_rows + 1`` rows."""
    wide = [F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)).cast("long")
            for name, kind in df.dtypes if kind in ("string", "binary") or "<" in kind]
    size = sum(wide, F.lit(8 * len(df.columns)).cast("long"))
    rows, total = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and total <= max_bytes else df


def spread_for_fitting(df: DataFrame, rows: int, key: str, rows_per_task: int = FIT_ROWS_PER_TASK) -> DataFrame:
    """Deal ``df``, which holds about ``rows`` rows, by ``key`` over tasks of
    about ``rows_per_task`` rows; return it unchanged if one task may hold all.

    Adaptive execution merges partitions by their shuffled bytes. A model
    reads encoded vectors, which are many times wider, in each of its passes.
    """
    tasks = -(-rows // rows_per_task)
    return df if tasks <= 1 else df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), key)
