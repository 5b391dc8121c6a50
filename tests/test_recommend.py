"""Recommendations of unseen items from a factor model."""

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import recommend
from quarry.plans.recommend import best_unseen, fit_als, recommend_unseen


def test_ties_and_seen_items():
    items = np.array([[1.0], [2.0], [2.0], [0.5], [2.0]])
    user, item, score = best_unseen(np.array([[1.0], [-1.0]]), items, [np.array([1]), np.arange(4)], 2)
    assert list(zip(user.tolist(), item.tolist(), score.tolist())) == [(0, 2, 2.0), (0, 4, 2.0), (1, 4, -2.0)]


def test_one_visitor_of_everything_costs_others_nothing(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USER_GROUP", 20)
    monkeypatch.setattr(recommend, "ITEM_GROUP", 30)
    few = spark.range(50).select(F.col("id").alias("visitor_id"), F.explode(F.sequence(F.lit(0), F.lit(2))).alias("n"))
    few = few.select("visitor_id", ((F.col("visitor_id") * 7 + F.col("n") * 11) % 100).alias("cms_id"))
    busy = spark.range(95).select(F.lit(50).cast("long").alias("visitor_id"), F.col("id").alias("cms_id"))
    seen = few.union(busy).withColumn("visits", F.lit(1.0)).cache()
    model = fit_als(seen)
    found = recommend_unseen(model, seen, 10)
    users, items = ({r.id: np.array(r.features) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    own = {}
    for r in seen.collect():
        own.setdefault(r.visitor_id, set()).add(r.cms_id)
    rows = {}
    for r in found.collect():
        rows.setdefault(r.visitor_id, []).append((r["rank"], r.cms_id, r.score))
    for user, factors in users.items():
        left = sorted(((-float(np.float32(factors @ f)), i) for i, f in items.items() if i not in own[user]))[:10]
        got = sorted(rows.get(user, []))
        assert [r for r, _, _ in got] == list(range(1, len(left) + 1)) and not {i for _, i, _ in got} & own[user]
        assert np.allclose([s for _, _, s in got], [-s for s, _ in left], atol=1e-6)
