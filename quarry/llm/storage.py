"""Intermediate tables written below the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import run_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the files instead of recomputing ``df``, and a lost
    executor costs only its own tasks.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
