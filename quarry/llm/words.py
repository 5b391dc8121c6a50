"""Word hashes of whole Arrow text columns, computed on flat arrays.

A word is a run of bytes other than space and the controls 0x09 to 0x0D;
A to Z count as a to z. Hashes are 64 bits wide and depend on the word alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_BYTE[65:91] = _BYTE[97:123]

# An odd base has an inverse modulo 2**64, so a word's hash can be cut out of
# running sums over the whole column.
_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 2**64)

# Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 21


@dataclass
class Words:
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``;
    ``starts`` and ``stops`` are their byte offsets in ``data``, in which text
    ``i`` begins at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word, or of all it has."""
        return _cut(self.sums, self.starts, np.minimum(self.starts + size, self.stops))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins and ends."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``size`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def hash_words(column: pa.Array, breaks: np.ndarray = SPACES) -> Words:
    """Words of every text of ``column``; null counts as empty. ``breaks``
    tells for each byte value whether it separates words."""
    data, offsets = text_buffer(column)
    solid = ~breaks[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    return Words(data, offsets, starts, stops, np.searchsorted(starts, offsets), _cut(sums, starts, stops), sums)


def _cut(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return mix((sums[stops] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` neighbouring values; run ``i`` starts at value ``i``."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(_powers(0xD6E8FEB86659FD93, k)):
        total += hashes[j:j + n] * factor
    return mix(total)
