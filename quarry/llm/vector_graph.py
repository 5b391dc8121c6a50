"""Near-duplicate embeddings through a pruned neighbour graph.

Vectors are dealt to overlapping shards around sampled centres; the nearest
centre is a vector's home. In each shard every vector is joined to close
vectors in different directions (robust pruning), and the neighbours from all
shards are united. A search starts in the shards of the vector and compares it
with all that are at home there. From those within range it follows the edges
of the united graph into further shards, in rounds, until no new shard is
reached. Links are verified in double precision. Recall is audited on a sample
against a comparison with all vectors; while it is too low, the shards overlap
more, at last so much that all vectors are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

MIN_COSINE = 0.9
SHARD_VECTORS = 1000
DEGREE, ALPHA = 24, 1.2
# The search also follows edges of vectors that miss the range by this much.
SLACK = 0.08
# Shards per vector, doubled until the audited recall is reached.
OVERLAP = 3
AUDIT_QUERIES, MIN_RECALL = 256, 0.97


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of unit length, one per row, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True, initial=0)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _assign(centres: np.ndarray, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = np.argsort(-(_matrix(batch.column("embedding")) @ centres.T), axis=1, kind="stable")[:, :overlap]
            rows = np.repeat(np.arange(len(batch)), near.shape[1])
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(near.ravel().astype(np.int64)),
                 pa.array(near[rows, 0].astype(np.int64))], [*batch.schema.names, "shard", "home"])
    return run


def _pruned(shard: pa.Table) -> pa.Table:
    """Home shards of the neighbours of every vector of one shard."""
    nodes, x = shard["node"].to_numpy(), _matrix(shard["embedding"])
    owners, targets = [], []
    for a in range(0, len(x), 500):
        near = x[a:a + 500] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -2
        pool = np.argsort(-near, axis=1, kind="stable")[:, :4 * DEGREE]
        gap = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(near, pool, 1)))
        # A candidate goes if a chosen one is much closer to it than the vector.
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("qid,qjd->qij", x[pool], x[pool])))
        open_ = np.take_along_axis(near, pool, 1) > -2
        chosen = np.zeros_like(open_)
        for i in range(pool.shape[1]):
            take = open_[:, i] & (chosen.sum(1) < DEGREE)
            chosen[:, i] = take
            open_ &= ~(take[:, None] & (ALPHA * between[:, i] <= gap))
        owners.append(a + np.nonzero(chosen)[0])
        targets.append(pool[chosen])
    owner, target = np.concatenate(owners), np.concatenate(targets)
    # Edges lead both ways.
    doors = np.unique(np.c_[np.r_[owner, target], shard["home"].to_numpy()[np.r_[target, owner]]], axis=0)
    return pa.table({"node": nodes[doors[:, 0]], "door": doors[:, 1]})


def _search(shard: pa.Table) -> pa.Table:
    """Compare the vectors that ask in one shard with those at home there.
    Gives the number of rows linked, a common root for all vectors that these
    links connect, and the shards that edges lead to from there."""
    nodes, x = shard["node"].to_numpy(), _matrix(shard["embedding"])
    asks = np.flatnonzero(shard["asks"].to_numpy())
    home = np.flatnonzero(shard["home"].to_numpy() == shard["shard"].to_numpy())
    copies = shard["copies"].to_numpy()[home]
    lists = shard["doors"].combine_chunks().take(pa.array(home))
    shards, door = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    opens = np.zeros((len(home), len(shards)), np.float32)
    opens[np.repeat(np.arange(len(home)), lists.value_lengths().fill_null(0).to_numpy()), door] = 1
    hits, root, doors = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), [[]] * len(nodes)
    for a in range(0, len(asks), 500):
        queries = asks[a:a + 500]
        score = x[queries] @ x[home].T
        who, to = np.nonzero(score >= MIN_COSINE)
        np.add.at(hits, queries[who], copies[to])
        who, to = queries[who], home[to]
        while len(who) and (root[who] != root[to]).any():
            low = np.minimum(root[who], root[to])
            np.minimum.at(root, root[who], low)
            np.minimum.at(root, root[to], low)
            while (root[root] != root).any():
                root = root[root]
        reached = (score >= MIN_COSINE - SLACK).astype(np.float32) @ opens > 0
        for query, row in zip(queries.tolist(), reached):
            doors[query] = shards[row]
    return pa.table({"node": nodes, "hits": hits, "root": nodes[root], "doors": pa.array(doors, pa.list_(pa.int64()))})


def _links(vectors: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """(node, hits, root) per vector and searched shard. Each vector is at home
    in one shard, so the hits of a vector add up to its links and itself."""
    shards = saved(vectors.mapInArrow(
        _assign(centres, overlap), "node long, embedding array<float>, copies long, shard long, home long"),
        "vector_shards")
    doors = saved(shards.groupBy("shard").applyInArrow(_pruned, "node long, door long")
                  .groupBy("node").agg(F.collect_set("door").alias("doors")), "vector_doors")
    asked = shards.select("node", "shard")
    table = shards.withColumn("asks", F.lit(True)).join(doors, "node", "left")
    links = None
    while True:
        found = saved(table.groupBy("shard").applyInArrow(
            _search, "node long, hits long, root long, doors array<long>"), "vector_links")
        links = found if links is None else links.union(found)
        # Shards that an edge leads to and that the vector has not asked yet.
        new = saved(found.select("node", F.explode("doors").alias("shard")).distinct()
                    .join(asked, ["node", "shard"], "left_anti"), "vector_frontier")
        if new.isEmpty():
            return links.drop("doors")
        asked = asked.union(new)
        members = shards.where("shard = home").join(new.select("shard").distinct(), "shard", "left_semi").join(doors, "node", "left")
        visitors = new.join(vectors, "node").withColumns({"home": F.lit(-1).cast("long"), "doors": F.lit(None).cast("array<long>")})
        table = members.withColumn("asks", F.lit(False)).unionByName(visitors.withColumn("asks", F.lit(True)))


def _true_links(queries: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries))
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                near = _matrix(part.column("embedding")) @ queries.T >= MIN_COSINE
                total += part.column("copies").to_numpy().astype(float) @ near.astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(queries))), pa.array(total.astype(np.int64))], ["query", "links"])
    return run


def audit_recall(vectors: DataFrame, links: DataFrame, queries: int = AUDIT_QUERIES) -> float:
    """Mean share of its links that the search has found for a vector that has
    some. Vectors with and without found links are sampled apart, compared
    with all vectors and weighted by their numbers, so that neither large
    groups nor the many vectors without links hide what is missing."""
    both = vectors.join(links, "node").withColumn("linked", F.col("n_links") > 0)
    numbers = dict(both.groupBy("linked").count().collect())
    right = wanted = 0.0
    for linked, number in numbers.items():
        sample = both.where(F.col("linked") == linked).orderBy(F.xxhash64("node")).limit(
            queries if linked else 4 * queries).select("embedding", "n_links").toArrow()
        true = vectors.mapInArrow(_true_links(_matrix(sample["embedding"])), "query long, links long")
        true = true.groupBy("query").agg(F.sum("links").alias("links")).orderBy("query").toArrow()["links"].to_numpy() - 1
        some = true > 0
        right += number / len(true) * (sample["n_links"].to_numpy()[some] / true[some]).sum()
        wanted += number / len(true) * some.sum()
    return right / wanted if wanted else 1.0


def similar_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least 0.9 and group what links reach.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id in the group) and ``kept`` (true
    if that is the own id). Equal vectors are searched once and count as
    links of each other. Vectors that are null, zero, of another length than
    most or hold null or non-finite values link with nothing.
    """
    rows = embeddings.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<float>").alias("embedding"))
    size = rows.where("size(embedding) > 0").agg(F.mode(F.size("embedding"))).first()[0] or 0
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce((F.size("embedding") == size) & ~odd & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    vectors = saved(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    searched = vectors.select("node", "embedding", "copies")

    centres = max(1, math.ceil(vectors.count() / SHARD_VECTORS))
    sample = searched.orderBy(F.xxhash64("node", F.lit(1))).limit(centres).toArrow()
    overlap = OVERLAP
    while True:
        links = _links(searched, _matrix(sample["embedding"]) if len(sample) else np.zeros((1, size)), overlap)
        counts = saved(links.groupBy("node").agg((F.sum("hits") - 1).alias("n_links")), "vector_counts")
        # With all vectors in every shard, all have been compared.
        if overlap >= centres or audit_recall(searched, counts) >= MIN_RECALL:
            break
        overlap *= 2

    labels = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = (vectors.join(counts, "node")
               .join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    found = grouped.join(lowest, "component").select("embedding", "n_links", "component_id")
    # Unusable vectors have no partner here.
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"))


def run_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
