"""Balanced shards from a k-d tree over document metadata.

Every node of the tree is split at the median by bytes along the dimension in
which its documents spread widest, so a shard holds documents of similar
origin and all shards hold nearly the same number of bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import NumericType

from quarry.llm.storage import saved
from quarry.sources.tables import read_table

# Order of rows along a dimension: 31 bits of the coordinate, then 31 bits
# that settle ties, read 16 bits at a time.
_HALF = 31
_STEPS = (46, 30, 14, 0)


def _medians(rows: DataFrame) -> DataFrame:
    """(node, cut): the key up to which each node of ``rows`` (node, key,
    size) has half of its bytes.

    Each pass sums bytes per digit of the key and narrows every node to the
    digit that holds the median, so no task sorts or gathers a whole node.
    """
    left = rows.groupBy("node").agg((F.sum("size") / 2).alias("wanted")).withColumn("cut", F.lit(0).cast("long"))
    before = 63
    for shift in _STEPS:
        # At most one row per node; the number of nodes is the caller's choice.
        at = rows.join(F.broadcast(left.drop("size")), "node").where(
            F.shiftright("key", before) == F.shiftright("cut", before))
        sums = at.groupBy("node", "wanted", F.shiftright("key", shift).alias("digit")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("digit"))
        left = (sums.withColumn("upto", upto).where("upto >= wanted").groupBy("node")
                .agg(F.min_by(F.struct("wanted", "digit", "upto", "size"), "digit").alias("first"))
                .select("node", (F.col("first.wanted") - F.col("first.upto") + F.col("first.size")).alias("wanted"),
                        F.shiftleft("first.digit", shift).alias("cut"), "first.size"))
        left = saved(left, "shard_medians")
        before = shift
    # The row at the median goes to the side that is shorter without it.
    return left.select("node", (F.col("cut") - (F.col("wanted") * 2 < F.col("size")).cast("int")).alias("cut"))


def kd_tree_shards(docs: DataFrame, dimensions: list[str], target_bytes: int | None = None,
                   shards: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every row into a shard of about ``target_bytes``, or into ``shards``
    shards (a power of two) of equal size.

    A row's size is the UTF-8 length of its text (none for null) plus 1.
    ``dimensions`` are columns of ``docs``: numbers count by value, others by
    a hash of their text, nulls lie lowest. Returns one row per input row:
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``
    (from 0 without gaps within the shard). Equal rows are placed one by one.
    A single text larger than the target makes its shard larger.
    """
    def coordinate(name: str):
        column = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.coalesce(column.cast("double"), F.lit(float("-inf")))
        return F.coalesce(F.crc32(column.cast("string").cast("binary")).cast("double"), F.lit(-1.0))

    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = saved(docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.array(*map(coordinate, dimensions)).alias("at"),
                             F.monotonically_increasing_id().alias("row_id")), "shard_rows")
    lows = [F.min(F.when(F.col("at")[i] > float("-inf"), F.col("at")[i])).alias(f"low{i}") for i in range(len(dimensions))]
    highs = [F.max(F.when(F.col("at")[i] < float("inf"), F.col("at")[i])).alias(f"high{i}") for i in range(len(dimensions))]
    whole = rows.agg(F.sum("size").alias("size"), *lows, *highs).first()
    total = whole["size"] or 0
    if shards:
        if shards & (shards - 1):
            raise ValueError("the number of shards must be a power of two")
        depth = shards.bit_length() - 1
    else:
        depth = max(0, math.ceil(math.log2(max(1, total) / target_bytes)))

    def scaled(i: int):
        low, high = whole[f"low{i}"], whole[f"high{i}"]
        span = (high - low) if low is not None and high is not None and high > low else 1.0
        share = (F.col("at")[i] - F.lit(low or 0.0)) / span
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.when(F.isnan(share), 1.0).otherwise(share)))

    rows = rows.withColumn("at", F.array(*[scaled(i) for i in range(len(dimensions))])).withColumn("node", F.lit(0))
    tie = F.shiftrightunsigned(F.xxhash64("row_id"), 64 - _HALF)
    for _ in range(depth if total else 0):
        spread = [F.struct((F.max(F.col("at")[i]) - F.min(F.col("at")[i])).alias("width"), F.lit(-i).alias("dim"))
                  for i in range(len(dimensions))]
        widest = saved(rows.groupBy("node").agg((-F.array_max(F.array(*spread))["dim"]).alias("dim")), "shard_nodes")
        # One row per node, as above.
        keyed = rows.join(F.broadcast(widest), "node").withColumn(
            "key", F.shiftleft((F.col("at")[F.col("dim")] * (2**_HALF - 1)).cast("long"), _HALF) + tie).drop("dim")
        cuts = _medians(keyed.select("node", "key", "size"))
        rows = (keyed.join(F.broadcast(cuts), "node")
                .withColumn("node", F.col("node") * 2 + (F.col("key") > F.col("cut")).cast("int")).drop("key", "cut"))

    # Slots: rows are counted per shard and input partition, then numbered
    # within each such part.
    rows = saved(rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), "row_id",
                             F.shiftright("row_id", 33).alias("part")), "shard_nodes")
    parts = rows.groupBy("shard", "part").count()
    parts = parts.select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
                                           - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row_id"))
    return rows.withColumn("number", number).join(parts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal size, by source, language and length."""
    docs = read_table(spark, folder, "documents").withColumn(
        "length", F.log1p(F.coalesce(F.length("text"), F.lit(0)).cast("double")))
    return kd_tree_shards(docs, ["source", "lang", "length"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
