"""Fingerprints from a randomised edit embedding.

A walk reads a text and at each step writes down the character it stands on.
Random bits, the same for all texts and chosen by step and character, tell
whether it moves on. Walks over two texts that differ by an edit fall into
step again soon after it, so edit distance becomes Hamming distance between
what they wrote. Texts are walked in blocks whose ends depend on the text
around them, so an insertion does not shift later blocks and all blocks of a
batch can be walked at once.

The fingerprint samples what the walks wrote: positions are dealt to slots by
hash and each slot keeps a byte of its lowest one. The share of equal slots,
of those that are filled, estimates how much two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.storage import saved
from quarry.llm.words import mix, slices

SLOTS = 128
# Blocks end where a hash of the last characters falls on one value in this
# many, and after MAX_BLOCK characters at the latest.
BLOCK, MAX_BLOCK, CONTEXT = 512, 2048, 12
# The walks write in groups of this many characters.
GROUP = 8
_MOVES = np.random.default_rng(11).integers(0, 2, (4096, 256), np.int64)


def _block_starts(symbols: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """First positions of all blocks; ``texts`` holds where texts begin."""
    seen = np.zeros(len(symbols), np.uint64)
    for back in range(CONTEXT):
        seen[CONTEXT - 1:] += symbols[CONTEXT - 1 - back:len(symbols) - back].astype(np.uint64) * np.uint64(
            pow(0x9E3779B97F4A7C15, back + 1, 2**64)) if len(symbols) >= CONTEXT else np.uint64(0)
    ends = np.flatnonzero(mix(seen) % np.uint64(BLOCK) == 0) + 1
    begin = texts[np.searchsorted(texts, ends, "right") - 1]
    # The first characters of a text have no context of their own.
    ends = ends[(ends - begin >= CONTEXT) & (ends < len(symbols))]
    starts = np.union1d(texts, ends)
    lengths = np.diff(np.r_[starts, len(symbols)])
    pieces = -(-lengths // MAX_BLOCK)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(starts, pieces) + within * MAX_BLOCK


def fingerprints(texts: list[str]) -> list[str]:
    """Fingerprint of each text as hexadecimal digits, two per slot."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    lowest = np.full(len(texts) * SLOTS, 2**63 - 1, np.int64)
    if len(codes):
        symbols = (codes * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
        offsets = np.cumsum(lengths) - lengths
        starts = _block_starts(symbols, offsets[lengths > 0])
        ends = np.r_[starts[1:], len(symbols)]
        order = np.argsort(starts - ends, kind="stable")
        at, last = starts[order].copy(), ends[order] - 1
        owner = (np.searchsorted(offsets + lengths, starts, "right") * SLOTS)[order]
        written = np.zeros(len(at), np.uint64)
        step = 0
        while len(at):
            for _ in range(GROUP):
                symbol = symbols[np.minimum(at, last)]
                written = written << np.uint64(8) | symbol
                at += _MOVES[step % len(_MOVES)][symbol]
                step += 1
            drawn = mix(written + np.uint64(step))
            np.minimum.at(lowest, owner + (drawn % np.uint64(SLOTS)).astype(np.int64), (drawn >> np.uint64(8)).view(np.int64))
            going = at <= last
            if not going.all():
                at, last, owner, written = at[going], last[going], owner[going], written[going]
    # Zero stands for a slot without any position.
    digits = (lowest % 255 + 1).astype(np.uint8)
    digits[lowest == 2**63 - 1] = 0
    return [digits[i:i + SLOTS].tobytes().hex() for i in range(0, len(digits), SLOTS)]


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = [pa.array(fingerprints([t or "" for t in batch.column(name).to_pylist()]), pa.string())
                 for name in batch.schema.names[2:]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.StructArray.from_arrays(found, batch.schema.names[2:])], ["row", "fingerprints"])


def fingerprint_texts(docs: DataFrame, *text_columns: str) -> DataFrame:
    """Fingerprint one or more text columns of every row.

    Returns ``row`` (a struct of the input's other columns) and
    ``fingerprints`` (a struct with the names of the text columns). Null and
    empty texts have the fingerprint of zeros; equal texts have equal ones.
    """
    others = [c for c in docs.columns if c not in text_columns]
    # The first text also stands for the row's size.
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_columns[0]).alias("text"),
                       *[F.col(c).alias(c if c != "text" else "text_") for c in text_columns])
    names = ", ".join(f"`{c if c != 'text' else 'text_'}`: string" for c in text_columns)
    out = rows.mapInArrow(_fingerprint, f"row {rows.schema['row'].dataType.simpleString()}, fingerprints struct<{names}>")
    return out.select("row", F.struct(*[F.col("fingerprints")[c if c != "text" else "text_"].alias(c)
                                        for c in text_columns]).alias("fingerprints"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints, 0 to 1. Slots that are empty
    in both say nothing; two fingerprints of empty texts are alike."""
    slots = F.sequence(F.lit(1), F.lit(2 * SLOTS - 1), F.lit(2))
    filled = F.filter(slots, lambda i: (F.substring(a, i, 2) != "00") | (F.substring(b, i, 2) != "00"))
    same = F.filter(filled, lambda i: F.substring(a, i, 2) == F.substring(b, i, 2))
    return F.coalesce(F.try_divide(F.size(same), F.size(filled)), F.lit(1.0))


def near_copies(docs: DataFrame, max_edits: float = 0.1, bands: int = 24, band_slots: int = 3) -> DataFrame:
    """Find documents (doc_id, text) that a few edits turn into a lower one.

    Documents meet in a band when they agree in ``band_slots`` sampled slots.
    Each is compared with the lowest document of every band it is in, not with
    all, and kept if at most ``max_edits`` edits per character of the longer
    text separate the two. Returns (doc_id, copy_of, edits). Null ids and null
    or empty texts match nothing; of rows with one id the first text counts.
    """
    docs = docs.where("doc_id is not null and text <> ''").groupBy("doc_id").agg(F.min("text").alias("text"))
    marked = saved(fingerprint_texts(docs, "text").select("row.doc_id", F.col("fingerprints.text").alias("mark")),
                   "edit_fingerprints")
    draw = np.random.default_rng(5)
    keys = [F.concat(F.lit(f"{b}:"), *[F.substring("mark", int(2 * s + 1), 2) for s in draw.choice(SLOTS, band_slots, False)])
            for b in range(bands)]
    banded = marked.select("doc_id", F.explode(F.array(*keys)).alias("band"))
    lowest = banded.groupBy("band").agg(F.min("doc_id").alias("copy_of"))
    pairs = banded.join(lowest, "band").where("doc_id > copy_of").select("doc_id", "copy_of").distinct()
    others = docs.select(F.col("doc_id").alias("copy_of"), F.col("text").alias("other"))
    limit = F.floor(F.greatest(F.length("text"), F.length("other")) * max_edits).cast("int")
    return (pairs.join(docs, "doc_id").join(others, "copy_of")
            .withColumn("edits", F.levenshtein("text", "other")).where(F.col("edits") <= limit)
            .select("doc_id", "copy_of", "edits"))
