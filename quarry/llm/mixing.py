"""Sampling documents so that the kept tokens follow target shares.

The shares are given per dimension (source, language, topic), not per
combination. Iterative proportional fitting scales the token count of each
combination to one dimension after the other until all shares hold; what a
combination may keep of its tokens is the probability of its documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.storage import saved
from quarry.sources.tables import read_table

# Combinations of target values that the fit holds in memory, at most.
MAX_CELLS = 1_000_000
NO_VALUE = "(none)"


def rake(tokens: np.ndarray, codes: list[np.ndarray], shares: list[np.ndarray], budget: float,
         tolerance: float = 1e-6, rounds: int = 500) -> np.ndarray:
    """Tokens to keep per cell.

    ``tokens`` holds the available tokens per cell, ``codes[d]`` the cell's
    value in dimension ``d`` and ``shares[d]`` the target share of each value.
    No cell keeps more than it has, so shares that need more than that are
    met as far as possible.
    """
    kept = tokens * min(1.0, budget / max(tokens.sum(), 1.0))
    for _ in range(rounds):
        before = kept
        for code, share in zip(codes, shares):
            now = np.bincount(code, weights=kept, minlength=len(share))
            factor = np.divide(share * budget, now, out=np.zeros(len(share)), where=now > 0)
            kept = np.minimum(tokens, kept * factor[code])
        if np.abs(kept - before).max(initial=0) <= tolerance * max(budget, 1.0):
            break
    return kept


def flattened_shares(tokens: dict[str, float], power: float) -> dict[str, float]:
    """Shares in proportion to the tokens raised to ``power``: 1 keeps the
    corpus as it is, 0 makes all values equal."""
    raised = {k: v**power for k, v in tokens.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float] | float], budget: float,
                  text_column: str = "text", seed: int = 0, tokens_column: str | None = None) -> DataFrame:
    """Choose documents so that the kept tokens follow ``targets``.

    ``targets`` names columns of ``docs`` and gives either the share of each
    value or the power for :func:`flattened_shares`; ``budget`` is the share of
    all tokens to keep. Values without a share are not kept, a null value
    counts as "(none)". A token is a run of characters without white space;
    ``tokens_column`` names their number where it is known already.

    Returns ``row`` (a struct of the input's columns), ``n_tokens``,
    ``probability`` and ``chosen``. The choice depends on the row's values and
    ``seed`` alone, so equal rows share one fate. Texts without tokens have
    the probability of their combination, or the budget if it has no tokens.
    """
    names = list(targets)
    values = [F.coalesce(F.col(n).cast("string"), F.lit(NO_VALUE)) for n in names]
    counted = F.col(tokens_column) if tokens_column else F.regexp_count(text_column, F.lit(r"\S+"))
    rows = docs.select(F.struct("*").alias("row"), F.array(*values).alias("cell"),
                       F.coalesce(counted, F.lit(0)).cast("long").alias("n_tokens"),
                       F.xxhash64(F.lit(seed), *docs.columns).alias("draw"))
    sums = saved(rows.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")), "mixing_cells")
    found = sums.limit(MAX_CELLS + 1).collect()
    if len(found) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {', '.join(names)}; merge rare values first")
    tokens = np.array([r["tokens"] for r in found], float)
    codes, shares = [], []
    for i, name in enumerate(names):
        totals: dict[str, float] = {}
        for r in found:
            totals[r["cell"][i]] = totals.get(r["cell"][i], 0.0) + r["tokens"]
        share = targets[name] if isinstance(targets[name], dict) else flattened_shares(totals, targets[name])
        place = {v: k for k, v in enumerate(totals)}
        codes.append(np.array([place[r["cell"][i]] for r in found], int))
        shares.append(np.array([share.get(v, 0.0) for v in totals]))
    kept = rake(tokens, codes, shares, budget * tokens.sum())
    probability = np.divide(kept, tokens, out=np.full(len(tokens), float(budget)), where=tokens > 0)
    weights = docs.sparkSession.createDataFrame(
        [(r["cell"], float(p)) for r, p in zip(found, probability)], "cell array<string>, probability double")
    # At most MAX_CELLS rows.
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(2**53))
    return rows.join(F.broadcast(weights), "cell").select(
        "row", "n_tokens", "probability", (uniform < F.col("probability")).alias("chosen"))


# Topics are found in counts of words, each word hashed to one of these places.
WORD_PLACES = 1024
TOPICS = 16


def with_topics(docs: DataFrame, text_column: str = "text", topics: int = TOPICS, seed: int = 0) -> DataFrame:
    """``docs`` with a column ``topic``: documents that use similar words share one.

    Word counts of whole texts are weighted by how rare the words are and
    scaled to length one; k-means over all documents finds the topics. Words
    are runs without white space, in lower case; ``n_words`` is their number,
    and texts without any have no topic (null). Counting is the costly part,
    so the documents are stored with their counts.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text_column, F.lit(""))), r"\s+"), "")
    counter = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_PLACES)
    counted = saved(counter.transform(docs.withColumn("_words", words))
                    .withColumn("n_words", F.size("_words")).drop("_words"), "word_counts")
    with_words = counted.where("n_words > 0").select("_counts")
    if with_words.isEmpty():
        return counted.select(*docs.columns, "n_words", F.lit(None).cast("string").alias("topic"))
    model = Pipeline(stages=[
        IDF(inputCol="_counts", outputCol="_weighted"),
        Normalizer(inputCol="_weighted", outputCol="_features"),
        KMeans(k=topics, seed=seed, featuresCol="_features", predictionCol="_topic"),
    ]).fit(with_words)
    return model.transform(counted).select(
        *docs.columns, "n_words", F.when(F.col("n_words") > 0, F.col("_topic").cast("string")).alias("topic"))


# Large sources shrink towards the others; languages and topics stay nearly as
# they are. Seven tenths of all tokens are kept.
CORPUS_TARGETS = {"source": 0.5, "lang": 0.9, "topic": 0.9}
CORPUS_BUDGET = 0.7


def _mixed(docs: DataFrame) -> DataFrame:
    packed = with_topics(docs).select(F.struct(*docs.columns).alias("doc"), "source", "lang", "topic", "n_words")
    return mix_documents(packed, CORPUS_TARGETS, CORPUS_BUDGET, tokens_column="n_words")


def choose_corpus(docs: DataFrame) -> DataFrame:
    """Keep the documents chosen for the corpus mix; all columns stay."""
    return _mixed(docs).where("chosen").select("row.doc.*")


def run_corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and choice of every document for the corpus mix."""
    return _mixed(read_table(spark, folder, "documents")).select(
        "row.doc.doc_id", "row.source", "row.lang", "row.topic", "n_tokens", "probability", "chosen")
