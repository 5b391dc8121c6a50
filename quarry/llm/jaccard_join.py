"""Exact Jaccard join of documents on word shingles.

Two documents link when their shingle sets overlap by at least three
quarters of the union. A linked document therefore shares three quarters of
its own shingles with one other document, which leaves few candidates:

1. Equal sets collapse into one class.
2. Classes too few of whose lowest-hashed shingles occur in another class
   cannot link and drop out.
3. The rest order their shingles from rare to common. Linked classes share a
   shingle in the first quarter of that order, the prefix. Classes with the
   same prefix and size form one group.
4. Groups that share a prefix shingle are paired. Sizes and positions rule
   pairs out before their members are expanded and compared.

Members are first compared with the lowest member of their group, and group
leaders with one leader per shingle, another one each time. Only what is still
in different components afterwards is compared pair by pair, so a large group of near
copies costs a number of comparisons proportional to its size and still no
connection is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import saved
from quarry.llm.words import hash_words, mix, runs, slices
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
# Links need intersection * 4 >= union * 3.
SHARED, OF = 3, 4
# Shingles at the start of a prefix by which two groups tell where they meet.
HEAD = 32


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    words = hash_words(texts)
    all_runs = runs(words.hashes, SHINGLE_WORDS)
    for a, b in zip(words.bounds, words.bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(all_runs[a:b - SHINGLE_WORDS + 1].view(np.int64))
        elif b > a:
            yield mix(runs(words.hashes[a:b], int(b - a)) + np.uint64(b - a)).view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def _common(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set of ``size`` shares with any set it links to."""
    return -(-size * SHARED // OF)


def _spare(size: int) -> int:
    """How many shared shingles the head of a set must show."""
    return -(-size // 10)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def _set_keys(sets: list[np.ndarray]) -> list[bytes | None]:
    return [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = list(_shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(_set_keys(sets), pa.binary())], ["doc_id", "text_key", "n_shingles", "set_key"])


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest shingles of each set: the quarter that a partner may lack and
    some that it must share."""
    for batch in slices(batches, "text"):
        sets = [s for s in _shingle_sets(batch.column("text")) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(_set_keys(sets), pa.binary()), _lists([s[:len(s) - _common(len(s)) + _spare(len(s))] for s in sets])],
            ["set_key", "head"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [batch.column("class"), _lists(list(_shingle_sets(batch.column("text"))))], ["class", "shingles"])


def _candidates(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes that share enough of their heads with others to have a link."""
    tokens = rows.select("text").mapInArrow(_heads, "set_key binary, head array<long>").select(
        F.xxhash64("set_key").alias("mark"), F.explode("head").alias("shingle"))
    same = Window.partitionBy("shingle")
    counts = (tokens.withColumn("shared", F.min("mark").over(same) < F.max("mark").over(same))
              .where("shared").groupBy("mark").count())
    # Every copy of a set has been counted.
    least = F.ceil(F.ceil(F.col("n_shingles") * SHARED / OF) / 10) * F.col("copies")
    return classes.withColumn("mark", F.xxhash64("set_key")).join(counts, "mark").where(F.col("count") >= least).select("class", "lowest")


def _ordered_sets(sets: DataFrame) -> DataFrame:
    """Add the group key and the prefix: (shingle, position) from rare to
    common, without shingles that occur in one set only."""
    tokens = sets.select("class", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    tokens = tokens.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1")
    # One list per set, as long as its document. Shingles of one set come first
    # in the order and need no entry.
    ordered = tokens.groupBy("class", "size").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("tokens"))
    alone = F.col("size") - F.size("tokens")
    length = F.col("size") - F.ceil(F.col("size") * SHARED / OF) + 1 - alone
    prefix = F.transform(F.slice("tokens", 1, F.greatest(length, F.lit(0)).cast("int")),
                         lambda t, i: F.struct(t["shingle"].alias("shingle"), (i + alone).alias("at")))
    return (ordered.select("class", "size", prefix.alias("prefix")).where(F.size("prefix") > 0)
            .withColumn("group_key", F.sha2(F.to_json(F.struct("size", "prefix")), 256)))


def _may_link(a: Column, b: Column, shared: Column, rest: Column) -> Column:
    """Whether ``shared`` + ``rest`` common shingles can reach the limit."""
    return (shared + rest) * (OF + SHARED) >= (a + b) * SHARED


def _sizes_fit(a: Column, b: Column) -> Column:
    return F.least(a, b) * OF >= F.greatest(a, b) * SHARED


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) of classes whose sets really link."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(both * OF >= (F.size("of_a") + F.size("of_b") - both) * SHARED).select("a", "b"))


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly the classes all links connect."""
    ordered = saved(_ordered_sets(sets), "jaccard_prefixes")
    sets = broadcast_if_small(sets)
    groups = ordered.groupBy("group_key").agg(
        F.min("class").alias("leader"), F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    tokens = saved(groups.select("leader", "size", F.col("prefix")[0]["at"].alias("own"), F.inline("prefix")), "jaccard_tokens")
    # From here on the leader names the group.
    members = ordered.join(groups.select("group_key", "leader"), "group_key").select("leader", "class")
    heads = groups.select("leader", F.slice("prefix", 1, HEAD)["shingle"].alias("head"))

    # Everyone against one leader, then against another one, as long as that
    # connects a good part of what it compares. Of many edited copies the one
    # with the fewest shingles of its own is alike to most others, so it comes
    # first; later turns draw, and favour such copies.
    links = members.where("class <> leader").select(F.col("class").alias("a"), F.col("leader").alias("b"))
    labels, turn = connected_components(_verified(links, sets)), 0
    while True:
        placed = tokens.join(labels.withColumnRenamed("node", "leader"), "leader", "left").withColumn("component", F.coalesce("component", "leader"))
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(turn), "leader"), 11) / F.lit(float(2**53)) if turn else F.lit(1.0)
        chosen = placed.groupBy("shingle").agg(
            F.min_by(F.struct("leader", "size", "component"), F.struct((F.col("own") + 1) * draw, "leader")).alias("one"))
        pairs = saved(placed.join(chosen, "shingle").where(F.col("component") != F.col("one.component"))
                      .where(_sizes_fit(F.col("size"), F.col("one.size")))
                      .select(F.greatest("leader", "one.leader").alias("a"), F.least("leader", "one.leader").alias("b"))
                      .distinct(), "jaccard_pairs")
        new = saved(_verified(pairs, sets), "jaccard_links")
        # Labels connect what the links before them did.
        labels, turn = connected_components(new.union(labels)), turn + 1
        if new.count() * 10 <= pairs.count():
            break

    # What is still apart, pair by pair.
    members = saved(members.join(labels.withColumnRenamed("node", "class"), "class", "left")
                    .select("leader", "class", F.coalesce("component", "class").alias("component")),
                    "jaccard_members")
    inside = members.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    tokens = tokens.join(inside, "leader").withColumn("mixed", F.expr("low <> high"))
    spread = tokens.groupBy("shingle").agg(F.min("low").alias("lowest"), F.max("high").alias("highest"))
    tokens = saved(tokens.join(spread.where("lowest <> highest").select("shingle"), "shingle").join(heads, "leader"),
                   "jaccard_apart")
    x, y = tokens.alias("x"), tokens.alias("y")
    # Two groups meet at each shingle they share; the first one is enough. It
    # can be told from the heads, unless it lies beyond them.
    met = F.get(F.array_intersect("x.head", "y.head"), 0)
    pairs = (x.join(y, F.col("x.shingle") == F.col("y.shingle"))
             .where("x.leader < y.leader and (x.mixed or y.mixed or x.low <> y.low)")
             .where(_sizes_fit(F.col("x.size"), F.col("y.size")))
             .where(_may_link(F.col("x.size"), F.col("y.size"), F.lit(1),
                              F.least(F.expr("x.size - x.at"), F.expr("y.size - y.at")) - 1))
             .where(F.coalesce(met, "x.shingle") == F.col("x.shingle"))
             .select(F.col("x.leader").alias("left_key"), F.col("y.leader").alias("right_key")).distinct())
    pairs = pairs.union(inside.where("low <> high").select("leader", "leader"))
    left = members.select(F.col("leader").alias("left_key"), F.col("class").alias("a"), F.col("component").alias("at_a"))
    right = members.select(F.col("leader").alias("right_key"), F.col("class").alias("b"), F.col("component").alias("at_b"))
    apart = (pairs.join(left, "left_key").join(right, "right_key")
             .where("at_a <> at_b and (left_key <> right_key or a < b)").select("a", "b"))
    return _verified(apart, sets).union(labels)


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that reach each other through near-duplicate links.

    Returns one row per input row: ``doc_id``, ``text_key`` (hash of the
    text), ``n_shingles`` (distinct shingles), ``component_id`` (smallest id
    in the group, the own id included) and ``kept`` (true for one text of each
    group). A text of one to four words is one shingle. Null, empty
    and blank texts have no shingle, link with nothing and are kept. Repeated
    rows stay repeated. Rows without an id take part; they name a group only
    if no member has an id.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    sizes = saved(rows.mapInArrow(_sizes, "doc_id long, text_key long, n_shingles long, set_key binary"), "jaccard_sizes")
    ranked = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    classes = saved(sizes.where("set_key is not null").groupBy("set_key").agg(
        F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"), F.min(ranked).alias("lowest"))
        .withColumn("class", F.monotonically_increasing_id()), "jaccard_classes")
    chosen = saved(_candidates(rows, classes).select(
        "class", F.col("lowest.doc_id").alias("of_id"), F.col("lowest.text_key").alias("of_key")), "jaccard_candidates")
    texts = rows.join(broadcast_if_small(chosen), F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")))
    sets = saved(texts.select("class", "text").mapInArrow(_full_sets, "class long, shingles array<long>")
                 .dropDuplicates(["class"]), "jaccard_sets")
    labels = connected_components(_links(sets))

    labelled = (classes.select("set_key", "class", "lowest").join(labels.withColumnRenamed("node", "class"), "class", "left")
                .withColumn("component", F.coalesce("component", "class")))
    first = labelled.groupBy("component").agg(F.min("lowest").alias("first"))
    named = labelled.join(first, "component").select("set_key", "first")
    return sizes.join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.isnull("set_key"), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (F.isnull("set_key") | (ranked == F.col("first"))).alias("kept"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Drop all but one document of each near-duplicate group; all columns
    stay. Texts without words are kept, equal rows of one id become one."""
    kept = near_duplicate_classes(docs).where("kept").select("doc_id", "text_key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                        F.xxhash64("text").alias("key"))
    return (keyed.join(kept, keyed["id"].eqNullSafe(kept["doc_id"]) & (keyed["key"] == kept["text_key"]), "left_semi")
            .dropDuplicates(["id", "key"]).select("row.*"))


def run_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by word shingles."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id")
