"""Replay-safe streaming outputs kept as per-batch delta partitions.

A ``foreachBatch`` writer aggregates its micro-batch and overwrites the
folder ``batch_id=<n>`` of a delta table. A batch replayed after a failure
rewrites the same folder with the same rows, so nothing is counted twice,
and the stream's checkpoint guarantees no batch is skipped. Readers merge
the deltas with the same aggregate (sum, min, distinct), so totals live in
a durable table, not in executor state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery


def write_delta(batch: DataFrame, batch_id: int, table: str) -> None:
    """Overwrite the delta folder of one micro-batch (idempotent on replay)."""
    batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def delta_writer(table: str, aggregate: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function storing ``aggregate(batch)`` as a delta."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_delta(aggregate(batch), batch_id, table)
    return write


def read_deltas(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


def read_counters(spark: SparkSession, table: str, keys: Sequence[str],
                  value: str = "clicks") -> DataFrame:
    """Current totals: deltas summed per key. A key never seen has no row
    (reads as 0)."""
    return (read_deltas(spark, table).groupBy(*keys)
            .agg(F.sum(value).cast("long").alias(value)))


def counter_value(spark: SparkSession, table: str, keys: dict, value: str = "clicks") -> int:
    """Total for one key; 0 when the key was never counted."""
    cond = F.lit(True)
    for k, v in keys.items():
        cond = cond & (F.col(k) == F.lit(v))
    row = read_deltas(spark, table).filter(cond).agg(F.sum(value)).first()
    return int(row[0] or 0)


def compact(spark: SparkSession, table: str, target: str, keys: Sequence[str],
            value: str = "clicks") -> None:
    """Fold all deltas into one snapshot at ``target`` (a new folder)."""
    read_counters(spark, table, keys, value).write.mode("overwrite").parquet(target)


def run_until_caught_up(stream: DataFrame, batch_fn, checkpoint: str,
                        name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now through ``batch_fn`` and stop. A
    later call with the same checkpoint resumes after the last committed
    batch."""
    writer = (stream.writeStream.foreachBatch(batch_fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
