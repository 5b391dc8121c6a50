"""Exact search for the vectors with the largest inner products.

Queries and candidates are dealt into blocks, and every pair of blocks is
searched on its own. There the candidates lie column by column. Products are
summed a few dimensions at a time; what the other dimensions can still add is
bounded by the lengths of both remainders. Candidates that can no longer
reach the best k are dropped, and the rest move together for the next step.
The survivors' products are then computed exactly in whole numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.llm.storage import saved
from quarry.operators.ranking import top_k_per_group
from quarry.sources.tables import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 20_000, 20_000
STEP = 8
# Share of the product of lengths by which a sum in floating point may err.
ERROR = 1e-9


def scaled_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that are null
    or hold a null, infinite or undefined component. Products beyond a long
    integer are held to its range."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per list; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _exact(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers, held to the range of a long."""
    size = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(query.astype(float)).sum())
    if size < 2**62:
        return vectors @ query
    largest = np.iinfo(np.int64).max
    return np.clip(vectors.astype(object) @ query.astype(object), -largest, largest).astype(np.int64)


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` largest products with ``vectors``, equal ones
    by ascending id, without vectors that have the query's ``own`` id.
    Returns (query row, id, product)."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    # Dimensions with much mass first, so that little remains to be bounded.
    order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=0), kind="stable")
    columns, asked = np.ascontiguousarray(vectors.T[order], float), queries[:, order].astype(float)
    cuts = range(0, len(order), STEP)

    def remainders(squares: np.ndarray) -> list[np.ndarray]:
        """Lengths of what is left of each vector from every cut on."""
        return [np.sqrt(squares[cut:].sum(axis=0)) for cut in cuts] + [np.zeros(squares.shape[1])]

    left, asked_left = remainders(columns ** 2), remainders(asked.T ** 2)
    found = []
    for q in range(len(queries)):
        alive = np.flatnonzero(ids != own[q])
        total = np.zeros(len(alive))
        for step, cut in enumerate(cuts):
            if len(alive) <= k:
                break
            part = columns[cut:cut + STEP]
            total += asked[q, cut:cut + STEP] @ (part if len(alive) == len(ids) else part[:, alive])
            reach = asked_left[step + 1][q] * left[step + 1][alive] + ERROR * asked_left[0][q] * left[0][alive]
            needed = np.partition(total - reach, len(alive) - k)[len(alive) - k]
            keep = total + reach >= needed
            alive, total = alive[keep], total[keep]
        product = _exact(vectors[alive], queries[q])
        best = np.argsort(-product, kind="stable")[:k]
        found.append((np.full(len(best), q), ids[alive[best]], product[best]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both tables hold ``vec_id`` (long) and ``values`` (array of long, as
    :func:`scaled_components` makes them); other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. Null vectors and ids take no part, a candidate with the
    query's id is left out, and missing last components count as zero. Of equal
    candidates only the ``k + 1`` lowest ids are compared, since no other can
    be in a result. A row that repeats an id is a candidate of its own.
    """
    lowest = F.dense_rank().over(Window.partitionBy("values").orderBy("vec_id"))
    candidates = saved(candidates.select("vec_id", "values").dropna().withColumn("nth", lowest)
                       .where(F.col("nth") <= k + 1).drop("nth"), "search_candidates")
    queries = saved(queries.select("vec_id", "values").dropna().distinct(), "search_queries")
    number, width = candidates.agg(F.count("*"), F.max(F.size("values"))).first()
    asked, asked_width = queries.agg(F.count("*"), F.max(F.size("values"))).first()
    width = max(width or 0, asked_width or 0)
    query_blocks, candidate_blocks = math.ceil(asked / QUERY_BLOCK), math.ceil(number / CANDIDATE_BLOCK)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(max(1, others) - 1)).cast("array<bigint>")))

    def search(asking: pa.Table, block: pa.Table) -> pa.Table:
        own = asking["vec_id"].to_numpy()
        row, ids, score = best_products(_matrix(asking["values"], width), own,
                                        _matrix(block["values"], width), block["vec_id"].to_numpy(), k)
        return pa.table({"query_id": own[row], "vec_id": ids, "score": score})

    pair = ["query_block", "candidate_block"]
    found = (dealt(queries, *pair[:1], query_blocks, pair[1], candidate_blocks).groupBy(*pair)
             .cogroup(dealt(candidates, pair[1], candidate_blocks, pair[0], query_blocks).groupBy(*pair))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    return top_k_per_group(found, ["query_id"], [F.desc("score"), "vec_id"], k).select("query_id", "rank", "vec_id", "score")


def run_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings most alike to every fiftieth one."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", scaled_components(F.col("embedding")).alias("values"))
    return top_products(rows.where("vec_id % 50 = 0"), rows, 5)
