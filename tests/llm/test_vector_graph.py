"""Vector links against a comparison of all pairs."""

import numpy as np
import pytest

from quarry.llm import vector_graph
from quarry.llm.vector_graph import similar_vectors


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(150, 16))
    rows = np.concatenate([base, base[:60] + draw.normal(size=(60, 16)) * 0.2, np.repeat(base[:1], 30, 0)]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    table = [(i, v.tolist(), "x") for i, v in enumerate(rows)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in similar_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<float>, node string")).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        group = np.where(linked, group, len(rows)).min(1)
    assert [found[i].component_id for i in range(len(rows))] == group.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(1000, 1005))


@pytest.mark.parametrize("widened, share", [(True, 0.96), (False, 0.85)])
def test_partners_in_other_shards(spark, monkeypatch, widened, share):
    if not widened:
        monkeypatch.setattr(vector_graph, "audit_recall", lambda *_: 1.0)
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 20)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(1500, 64))
    rows = np.concatenate([base, base + draw.normal(size=base.shape) * 0.44]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = similar_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")).collect()
    number = np.array([r.n_links for r in sorted(found, key=lambda r: r.vec_id)])
    assert links.sum() > 1000 and (number <= links).all()
    assert number.sum() >= share * links.sum()
