"""Ranked search for the documents that share the most telling terms with items.

Only terms of the items matter, so each document shrinks to its bag: which of
these terms it holds and how often. Documents with equal bags and equal length
norms score alike whatever the item. They form a class that is scored once;
only the classes that win are expanded into their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.storage import saved
from quarry.llm.words import hash_words, slices
from quarry.operators.ranking import top_k_per_group
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.tables import read_table

# Terms consist of digits, letters and all characters outside ASCII.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# Items are searched in blocks of about this many bytes of text, which bounds
# the vocabulary that travels with the tasks.
ITEM_BYTES = 4 << 20


def _bags(vocabulary: np.ndarray):
    """Number of terms of each text, and (term, occurrences) of those in the
    sorted ``vocabulary`` as pairs of 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), BREAKS)
            text = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
            term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = vocabulary[term] == words.hashes
            both, times = np.unique(text[known] * len(vocabulary) + term[known], return_counts=True)
            text, term = np.divmod(both, len(vocabulary))
            pairs = np.stack([term, times], axis=1).astype("<i4")
            ends = np.searchsorted(text, np.arange(len(batch) + 1)) * 8
            bags = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(pairs)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds).astype(np.int64)), bags.cast(pa.binary())],
                ["doc_id", "n_terms", "bag"])
    return run


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and occurrences of every entry of all bags."""
    joined = np.frombuffer(b"".join(bags.to_pylist()), "<i4").reshape(-1, 2)
    sizes = pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8
    return np.repeat(np.arange(len(bags)), sizes), joined[:, 0], joined[:, 1].astype(np.int64)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many bags hold each term."""
    for batch in batches:
        terms, number = np.unique(_pairs(batch.column("bag"))[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int64)), pa.array(number)], ["term", "holders"])


def _best_classes(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, k: int):
    """The best ``k`` classes of each batch for every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, times = _pairs(batch.column("bag"))
            norm, first = batch.column("norm").to_numpy(), batch.column("first").to_numpy()
            gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[row]))
            by_term = np.argsort(term, kind="stable")
            row, term, gain = row[by_term], term[by_term], gain[by_term]
            found = []
            for item, (terms, repeats) in enumerate(items):
                score = np.zeros(len(batch), np.int64)
                starts, stops = np.searchsorted(term, terms), np.searchsorted(term, terms, "right")
                for a, b, times in zip(starts.tolist(), stops.tolist(), repeats.tolist()):
                    score[row[a:b]] += gain[a:b] * times
                hits = np.flatnonzero(score)
                if len(hits) > k:
                    hits = hits[score[hits] >= np.partition(score[hits], len(hits) - k)[len(hits) - k]]
                hits = hits[np.lexsort((first[hits], -score[hits]))[:k]]
                found.append((np.full(len(hits), item), first[hits], score[hits]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["item", "first", "score"])
    return run


def _search(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """(item, doc_id, score, rank); ``item`` is the row in ``items``."""
    words = hash_words(items["text"].combine_chunks(), BREAKS)
    vocabulary, terms = np.unique(words.hashes, return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item long, doc_id long, score long, rank int")
    asked = [np.unique(terms[a:b], return_counts=True) for a, b in zip(words.bounds, words.bounds[1:])]
    bags = saved(docs.mapInArrow(_bags(vocabulary), "doc_id long, n_terms long, bag binary"), "search_bags")

    number, total = bags.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    held = bags.select("bag").mapInArrow(_holders, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * number + 2) / (2 * n + 1))) for n in held["holders"].to_pylist()]

    bags = bags.where("length(bag) > 0").select(
        "doc_id", "bag", F.expr(f"75 + (25 * n_terms * {number}L) div {total}L").alias("norm"))
    classes = bags.groupBy("norm", "bag").agg(F.min("doc_id").alias("first"))
    # A class outside the best k has k better documents before its first one.
    best = saved(top_k_per_group(classes.mapInArrow(_best_classes(asked, weights, k), "item long, first long, score long"),
                                 ["item"], [F.desc("score"), "first"], k).drop("rank"), "search_classes")
    winners = bags.join(broadcast_if_small(best.select("first").distinct()), F.col("doc_id") == F.col("first")).drop("doc_id")
    members = top_k_per_group(bags.join(broadcast_if_small(winners), ["norm", "bag"]).select("first", "doc_id"), ["first"], ["doc_id"], k)
    return top_k_per_group(best.join(members.drop("rank"), "first").drop("first"), ["item"], [F.desc("score"), "doc_id"], k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for every item.

    ``docs`` has ``doc_id`` (long, unique) and ``text``, ``items`` has
    ``item_id`` and ``text``; other columns are ignored. A term's weight grows
    with its rarity, and its occurrences count less the more there are and
    the longer the document is. Scores are whole numbers. Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; ties go to the smaller id, and
    documents that share no term of weight with the item are left out. Null
    texts have no terms. Equal rows of ``items`` count once; different texts
    under one id are ranked each on its own. Terms are told apart by 64-bit
    hashes.
    """
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / ITEM_BYTES)
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        names = docs.sparkSession.createDataFrame(
            pa.table({"item": pa.array(range(len(part)), pa.int64()), "item_id": part["item_id"]}))
        found.append(_search(docs, part, k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def run_benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents closest to every benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
