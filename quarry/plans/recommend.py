"""Video recommendations from implicit visit counts by matrix factorisation.

Interactions come from the visitor dimension (gap-free visitor ids), so the
factorisation runs on Spark's ALS. Groups of visitors then meet groups of items
in cogrouped tasks, which leave out what a visitor has already seen before they
choose the best, so only the wanted number of items per visitor leaves a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.plans.weblog import load_visits, visitor_dimension
from quarry.session import run_folder

SEED = 42
HOLD_OUT = 0.1
# Rows of the factor tables that meet in one task.
USER_GROUP, ITEM_GROUP = 4096, 50_000
# Scores held at a time.
SCORES = 1 << 22


def video_interactions(visits: DataFrame) -> DataFrame:
    """Visits per (visitor_id, video id)."""
    _, facts = visitor_dimension(visits)
    return (facts.filter(F.col("cms_type") == "video")
            .groupBy("visitor_id", "cms_id").agg(F.sum("visits").cast("double").alias("visits")))


def held_out_flag(df: DataFrame, share: float = HOLD_OUT) -> DataFrame:
    """Stable hold-out of about ``share`` of the pairs, by hash of the pair."""
    bucket = F.pmod(F.xxhash64("visitor_id", "cms_id", F.lit(SEED)), F.lit(1000))
    return df.withColumn("held_out", bucket < int(share * 1000))


def fit_als(interactions: DataFrame) -> ALSModel:
    als = ALS(userCol="user", itemCol="item", ratingCol="visits", implicitPrefs=True, rank=10,
              regParam=0.01, alpha=1.0, maxIter=5, seed=SEED, coldStartStrategy="drop")
    return als.fit(interactions.select(F.col("visitor_id").cast("int").alias("user"),
                                       F.col("cms_id").cast("int").alias("item"), "visits"))


def best_unseen(users: np.ndarray, items: np.ndarray, seen: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``users`` and ``items`` (factors) of each user's ``k`` best items
    without those in ``seen`` (rows of ``items``), and their scores. Earlier
    items win ties."""
    found = []
    step = max(1, SCORES // max(1, len(items)))
    for at in range(0, len(users), step):
        part = users[at:at + step]
        # Summed factor by factor, so that equal factors give equal scores.
        total = np.zeros((len(part), len(items)))
        for f in range(items.shape[1]):
            total += part[:, f, None] * items[None, :, f]
        scores = total.astype(np.float32)
        for i, own in enumerate(seen[at:at + step]):
            scores[i, own] = -np.inf
        last = max(0, len(items) - k)
        worst = np.partition(scores, last, axis=1)[:, last]
        user, item = np.nonzero((scores >= worst[:, None]) & np.isfinite(scores))
        score = scores[user, item]
        order = np.lexsort((item, -score, user))
        user, item, score = user[order], item[order], score[order]
        place = np.arange(len(user)) - np.searchsorted(user, user)
        found.append((user[place < k] + at, item[place < k], score[place < k]))
    return tuple(np.concatenate(c) for c in zip(*found))


def recommend_unseen(model: ALSModel, seen: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` items per user by score, excluding items the user has seen
    (ties by item id)."""
    user_groups = max(1, math.ceil(model.userFactors.count() / USER_GROUP))
    item_groups = max(1, math.ceil(model.itemFactors.count() / ITEM_GROUP))

    def group(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = seen.groupBy(F.col("visitor_id").cast("int").alias("id")).agg(F.collect_set(F.col("cms_id").cast("int")).alias("seen"))
    users = model.userFactors.join(own, "id", "left").select(group(user_groups).alias("ug"), every(item_groups).alias("ig"), "id", "features", "seen")
    items = model.itemFactors.select(every(user_groups).alias("ug"), group(item_groups).alias("ig"), "id", "features")

    def best(u: pd.DataFrame, i: pd.DataFrame) -> pd.DataFrame:
        if u.empty or i.empty:
            return pd.DataFrame({"visitor_id": [], "cms_id": [], "score": []})
        i = i.sort_values("id")
        ids = i["id"].to_numpy()
        rows = []
        for own_ids in u["seen"]:
            wanted = np.array([] if own_ids is None else own_ids, ids.dtype)
            at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
            rows.append(at[ids[at] == wanted])
        user, item, score = best_unseen(np.vstack(u["features"]).astype(float), np.vstack(i["features"]).astype(float), rows, k)
        return pd.DataFrame({"visitor_id": u["id"].to_numpy()[user], "cms_id": ids[item], "score": score})

    fresh = (users.groupBy("ug", "ig").cogroup(items.groupBy("ug", "ig"))
             .applyInPandas(best, "visitor_id long, cms_id long, score double"))
    top = top_k_per_group(fresh, ["visitor_id"], [F.desc("score"), F.asc("cms_id")], k)
    return top.select("visitor_id", F.col("rank").cast("int"), "cms_id", "score")


def ranking_quality(hits: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    """Precision at ``k`` and mean average precision over users with
    held-out items. ``hits`` holds (visitor_id, rank) of every recommended
    item that is a held-out item; average precision sums precision at each
    hit's rank and divides by the user's number of held-out items."""
    per_user = truth.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("_held"))
    w = Window.partitionBy("visitor_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    scored = (hits.filter(F.col("rank") <= k)
              .withColumn("_p", F.count(F.lit(1)).over(w) / F.col("rank"))
              .groupBy("visitor_id").agg(F.count(F.lit(1)).alias("_hits"), F.sum("_p").alias("_ap")))
    joined = per_user.join(scored, "visitor_id", "left").fillna(0, ["_hits", "_ap"])
    return joined.agg((F.avg(F.col("_hits") / k)).alias("precision_at_10"),
                      F.avg(F.col("_ap") / F.col("_held")).alias("map"))


def run_content_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out 10 % of pairs, compare the model's precision at 10 and MAP
    with recommending the ten most visited videos, save the model fitted
    on all pairs and return its ten unseen videos per visitor."""
    root = run_folder(spark, "content_recommendations")
    inter = held_out_flag(video_interactions(load_visits(spark, folder))).cache()
    train, test = inter.filter(~F.col("held_out")), inter.filter(F.col("held_out"))
    recs = recommend_unseen(fit_als(train), train)
    als_hits = recs.join(test.select("visitor_id", "cms_id"), ["visitor_id", "cms_id"]).select("visitor_id", "rank")
    popular = (train.groupBy("cms_id").agg(F.sum("visits").alias("v"))
               .orderBy(F.desc("v"), "cms_id").limit(10)
               .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("v"), "cms_id"))))
    pop_hits = test.join(F.broadcast(popular.select("cms_id", "rank")), "cms_id").select("visitor_id", "rank")
    metrics = (ranking_quality(als_hits, test).withColumn("method", F.lit("als"))
               .unionByName(ranking_quality(pop_hits, test).withColumn("method", F.lit("most_visited"))))
    metrics.write.mode("overwrite").parquet(f"{root}/metrics")
    final = fit_als(inter)
    final.write().overwrite().save(f"{root}/model")
    out = f"{root}/recommendations"
    recommend_unseen(final, inter).write.mode("overwrite").parquet(out)
    inter.unpersist()
    return spark.read.parquet(out)
