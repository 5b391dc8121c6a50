"""Keys that occur more than once, found without moving a row per key.

Tasks send short fingerprints of their keys, sorted and packed into arrays.
Where two are equal, a bit of a filter of fixed size is set. Only keys with
such a bit then travel as rows; they are sorted, and each leads to the first
place that has it. A bit that several keys share costs a row, never a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Size of the filter that every task gets, 16 MB.
FILTER_BITS = 27
# Keys are packed in lots of about this many, for one part of their range each.
LOT = 1 << 22
_BUCKETS = 1 << 10

Keys = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def _packer(keys: Keys, part_bits: int, low: np.dtype) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fingerprints of a range: keys per bucket, and the bits below it."""
    low_bits = np.uint64(8 * low.itemsize)

    def packed(lot: list[np.ndarray]) -> pa.RecordBatch:
        # The highest bits of a key name its part, then its bucket.
        prints = np.sort(np.concatenate(lot) >> (np.uint64(64 - part_bits - 10) - low_bits))
        bucket = (prints >> low_bits).astype(np.int64)
        parts = np.unique(bucket // _BUCKETS)
        ends = np.r_[np.searchsorted(bucket, parts * _BUCKETS), len(bucket)].tolist()
        counts = [np.bincount(bucket[a:b] - p * _BUCKETS, minlength=_BUCKETS).astype("<u4").tobytes()
                  for p, a, b in zip(parts.tolist(), ends, ends[1:])]
        lows = [prints[a:b].astype(low).tobytes() for a, b in zip(ends, ends[1:])]
        return pa.RecordBatch.from_arrays([pa.array(parts), pa.array(counts, pa.binary()), pa.array(lows, pa.binary())],
                                          ["part", "counts", "lows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, size = [], 0
        for found in keys(batches):
            lot.append(found)
            size += len(found)
            if size >= LOT:
                yield packed(lot)
                lot, size = [], 0
        if size:
            yield packed(lot)
    return run


def _merger(part_bits: int, low: np.dtype) -> Callable[[pa.Table], pa.Table]:
    """Words of the filter with a bit for each fingerprint that is there twice."""
    def run(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        prints = []
        for counts, lows in zip(table["counts"].to_pylist(), table["lows"].to_pylist()):
            bucket = np.repeat(np.arange(_BUCKETS, dtype=np.uint64), np.frombuffer(counts, "<u4"))
            prints.append(bucket << np.uint64(8 * low.itemsize) | np.frombuffer(lows, low))
        prints = np.sort(np.concatenate(prints))
        twice = prints[1:][prints[1:] == prints[:-1]]
        width = part_bits + 10 + 8 * low.itemsize
        bit = np.unique((twice | np.uint64(part << width - part_bits)) >> np.uint64(width - FILTER_BITS))
        word, at = np.unique(bit >> np.uint64(6), return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (bit & np.uint64(63)), at) if len(at) else bit
        return pa.table({"word": word.astype(np.int64), "bits": bits.view(np.int64)})
    return run


def repeated_bits(rows: DataFrame, keys: Keys, expected: int) -> np.ndarray:
    """Filter with a bit for the highest FILTER_BITS of each key that occurs
    more than once. ``keys`` gives the keys of the rows of a task, about
    ``expected`` over all; their number sets the length of fingerprints and
    how many parts they are merged in."""
    part_bits = min(16, max(6, (expected // LOT).bit_length()))
    low = np.dtype("<u2" if expected < 1 << 28 else "<u4")
    found = (rows.mapInArrow(_packer(keys, part_bits, low), "part long, counts binary, lows binary")
             .groupBy("part").applyInArrow(_merger(part_bits, low), "word long, bits long")
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    words = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def is_repeated(filter_: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return (filter_[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)) == 1


def _leads(key: str, place: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first row of the current key, and the last row read so far.
        first = held = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.concat_tables(pa.Table.from_batches([b]) for b in (first, held, batch) if b is not None).combine_chunks()
            skipped = int(first is not None)
            marks = table[key].to_numpy()
            new = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]])
            group = np.repeat(new, np.diff(np.r_[new, len(marks)]))
            shared = np.r_[marks[1:] == marks[:-1], False] | (group != np.arange(len(marks)))
            out = np.flatnonzero(shared[:-1])
            out = out[out >= skipped]
            if len(out):
                yield _led(table, out, group[out], place)
            record = table.to_batches()[0]
            held = record.slice(len(marks) - 1)
            first = record.slice(int(group[-1]), 1) if group[-1] < len(marks) - 1 else None
        if first is not None:
            table = pa.Table.from_batches([first, held]).combine_chunks()
            yield _led(table, np.array([1]), np.array([0]), place)
    return run


def _led(table: pa.Table, rows: np.ndarray, firsts: np.ndarray, place: list[str]) -> pa.RecordBatch:
    own, first = (table.select(place).take(pa.array(i)).combine_chunks() for i in (rows, firsts))
    columns = [c.combine_chunks() for c in (*own.columns, *first.columns)]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.concat_arrays(c.chunks) for c in columns],
                                      [*place, *[f"first_{c}" for c in place]])


def lead_to_first(found: DataFrame, key: str, place: list[str]) -> DataFrame:
    """Each row whose ``key`` occurs more than once, with the columns ``place``
    and the same of the first such row (``first_...``), by these columns.

    Rows are sorted and read in order, so a key of very many rows needs no
    memory and no join."""
    types = dict(found.dtypes)
    schema = ", ".join([f"{c} {types[c]}" for c in place] + [f"first_{c} {types[c]}" for c in place])
    return (found.select(key, *place).repartition(key).sortWithinPartitions(key, *place)
            .mapInArrow(_leads(key, place), schema))
