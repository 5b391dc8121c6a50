"""Largest inner products against a comparison of all pairs."""

import math

import numpy as np

from quarry.llm import vector_search
from quarry.llm.vector_search import scaled_components, top_products


def all_pairs(rows, asks, k):
    """(query, rank, id, score) in plain Python."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if asks(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            out += [(q, n + 1, i, max(1 - 2**63, min(2**63 - 1, -s))) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def search(spark, rows, k=5):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, query_block string")
    table = table.withColumn("values", scaled_components(table.embedding))
    return sorted(map(tuple, top_products(table.where("vec_id % 10 = 0"), table, k).collect()))


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 150)
    draw = np.random.default_rng(3)
    vectors = [*draw.normal(size=(300, 20)), *np.repeat(draw.normal(size=(1, 20)) * 2, 60, 0), *np.round(draw.normal(size=(100, 20)))]
    order = draw.permutation(len(vectors))
    rows = [(int(i), v.tolist()) for i, v in zip(order, vectors)]
    rows += [(1000, None), (1010, [None] * 20), (1020, [math.nan] * 20), (1030, [math.inf] * 20), (1040, [0.0] * 20), (1050, [1.0]), (1060, [])]
    assert search(spark, rows) == all_pairs(rows, lambda i: i % 10 == 0, 5)


def test_few_rows_and_large_numbers(spark):
    rows = [(0, [1e15, -1.0]), (1, [3e12, 2.0]), (2, [-1e14, 2.0]), (3, [2.5, 0.1])]
    assert search(spark, rows) == all_pairs(rows, lambda i: i % 10 == 0, 5)
    assert search(spark, rows[:1]) == search(spark, []) == []
