"""Toxicity by multiple-instance learning.

Labels exist for documents only. A logistic model scores each sentence, and a
document is toxic if at least one sentence is: its score is the noisy-or of
the sentence scores. The sentence model is fitted through that formula, so it
also tells which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.storage import saved
from quarry.llm.words import SPACES, hash_words, slices
from quarry.sources.tables import read_table

# Labelled documents used to fit the model and bytes of their texts, at most.
TRAINING_DOCS, TRAINING_BYTES = 5000, 64 << 20
# Sentences end at these bytes; all ASCII punctuation separates words.
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?\n")] = True
_BREAKS = SPACES.copy()
_BREAKS[[b for b in range(128) if not chr(b).isalnum()]] = True
# Features: the word and its first bytes, in a table of this many cells. A
# feature counts once in a sentence.
_BEGINNINGS = (5, 6, 7)
_CELLS = 1 << 20
# Texts are scored in slices of about this many bytes. The arrays of a slice
# take some seventy times as much, in each of an executor's Python workers.
SCORED_BYTES = 1 << 18


@dataclass
class SentenceModel:
    """Weights of a sentence's features; sigmoid of their sum plus the bias."""

    weights: np.ndarray
    bias: float


@dataclass
class _Sentences:
    """Features row by row (one row per word), the sentence of each word and
    the document of each sentence."""

    features: np.ndarray
    sentence: np.ndarray
    document: np.ndarray
    spans: np.ndarray


def _sentences(texts: pa.Array) -> _Sentences:
    words = hash_words(texts, _BREAKS)
    features = np.stack([words.hashes, *(words.beginnings(k) + np.uint64(k) for k in _BEGINNINGS)], 1)
    features = (features >> np.uint64(44)).astype(np.int32)
    document = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    ended = np.cumsum(_SENTENCE_END[words.data])
    part = ended[words.starts] if len(ended) else ended
    new = np.r_[True, (np.diff(part) > 0) | (np.diff(document) > 0)] if len(part) else np.zeros(0, bool)
    last = np.r_[new[1:], True] if len(new) else new
    spans = np.stack([words.starts[new], words.stops[last]], 1) - words.offsets[document[new]][:, None]
    return _Sentences(features, np.cumsum(new) - 1, document[new], spans)


def _distinct(feature: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(sentence.astype(np.int64) * _CELLS + feature)
    return pairs % _CELLS, pairs // _CELLS


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def fit_sentence_model(texts: pa.Array, toxic: np.ndarray, rounds: int = 200, rate: float = 0.1,
                       penalty: float = 1e-4) -> SentenceModel:
    """Fit the sentence model to document labels by Adam on the noisy-or
    likelihood. Features that are spread alike over both classes are left out."""
    table = pa.record_batch([texts, pa.array(toxic)], ["text", "toxic"])
    docs, share = len(toxic), float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return SentenceModel(np.zeros(_CELLS, np.float32), 30.0 if share else -30.0)
    seen, bad = np.zeros(_CELLS), np.zeros(_CELLS)
    for part in slices([table], "text"):
        found = _sentences(part.column("text"))
        feature, doc = _distinct(found.features.ravel(), np.repeat(found.document[found.sentence], found.features.shape[1]))
        seen += np.bincount(feature, minlength=_CELLS)
        bad += np.bincount(feature, weights=part.column("toxic").to_numpy()[doc], minlength=_CELLS)
    contrast = (bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    chosen = np.flatnonzero((np.abs(contrast) > 2) & (seen >= 3))
    place = np.full(_CELLS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    features, sentences, documents, before, count = [], [], [], 0, 0
    for part in slices([table], "text"):
        found = _sentences(part.column("text"))
        cell = place[found.features]
        word, column = np.nonzero(cell >= 0)
        feature, sentence = _distinct(cell[word, column], found.sentence[word])
        features.append(feature)
        sentences.append(sentence + count)
        documents.append(found.document + before)
        before, count = before + len(part), count + len(found.document)
    feature, sentence, document = (np.concatenate(x) for x in (features, sentences, documents))
    weights = np.zeros(len(chosen) + 1)
    weights[-1] = np.log(share * docs / max(count, 1))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        z = np.bincount(sentence, weights=weights[feature], minlength=count) + weights[-1]
        total = np.bincount(document, weights=_softplus(z), minlength=docs)
        slope = np.where(toxic > 0, -1 / np.expm1(np.maximum(total, 1e-6)), 1.0)
        slope = slope[document] * np.exp(-_softplus(-z)) / docs
        gradient = np.append(np.bincount(feature, weights=slope[sentence], minlength=len(chosen)), slope.sum())
        gradient[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    table = np.zeros(_CELLS, np.float32)
    table[chosen] = weights[:-1]
    return SentenceModel(table, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, max_bytes: int = TRAINING_BYTES) -> SentenceModel:
    """Fit the model to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Of more than ``max_docs`` labels a fixed pseudo-random choice is used, and
    of their texts as many, in the order of the draw, as ``max_bytes`` hold.
    Labels are chosen before they meet the documents, so only chosen texts
    are moved. Rows without a label are ignored; without any label of one
    kind all scores are equal.
    """
    draw = F.xxhash64("doc_id").alias("draw")
    chosen = labels.where("toxic is not null AND doc_id is not null").select("doc_id", "toxic", draw).orderBy("draw", "toxic").limit(max_docs)
    rows = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity_sample")
    so_far = Window.orderBy("draw", "toxic").rowsBetween(Window.unboundedPreceding, 0)
    # One short row per chosen label.
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(so_far).alias("bytes")
    last = rows.select("draw", size).where(F.col("bytes") <= max_bytes).agg(F.max("draw")).first()[0]
    table = rows.where(F.col("draw") <= F.lit(last)).orderBy("draw", "toxic").limit(max_docs).select("text", "toxic").toArrow()
    return fit_sentence_model(table["text"].combine_chunks(), table["toxic"].to_numpy().astype(float))


def _scorer(cells: np.ndarray, values: np.ndarray, bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(_CELLS, np.float32)
        weights[cells] = values
        for batch in slices(batches, "text", SCORED_BYTES):
            texts = batch.column("text")
            found = _sentences(texts)
            word, column = np.nonzero(weights[found.features])
            feature, sentence = _distinct(found.features[word, column], found.sentence[word])
            z = np.bincount(sentence, weights=weights[feature], minlength=len(found.document)) + bias
            total = np.bincount(found.document, weights=_softplus(z), minlength=len(texts))
            blamed = np.flatnonzero(z >= 0)
            at = np.searchsorted(found.document[blamed], np.arange(len(texts) + 1)).astype(np.int32)
            encoded = {d: texts[d].as_py().encode() for d in set(found.document[blamed].tolist())}
            sentences = [encoded[d][a:b].decode() for d, (a, b) in
                         zip(found.document[blamed].tolist(), found.spans[blamed].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(-np.expm1(-total)),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(sentences, pa.string()))],
                ["row", "score", "offending"])
    return run


def score_documents(docs: DataFrame, model: SentenceModel, text_column: str = "text") -> DataFrame:
    """Score whole texts. Returns ``row`` (a struct of the input's columns,
    whatever their names), ``score`` (0 to 1) and ``offending``, the sentences
    that alone are toxic at 0.5 or more. Null, empty and blank texts score 0."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, score double, offending array<string>"
    cells = np.flatnonzero(model.weights)
    return rows.mapInArrow(_scorer(cells, model.weights[cells], model.bias), schema)


def held_out():
    """The fifth of the documents whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_on_tables(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit the model to the labels that are not held out."""
    return train(docs, labels.where(~held_out()))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop documents that score 0.5 or more; all columns stay."""
    return score_documents(docs, train_on_tables(docs, labels)).where("score < 0.5").select("row.*")


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the sentences that cause it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_on_tables(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, model).select(
        "row.doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
