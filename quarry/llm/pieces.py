"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Texts are cut where no piece of the vocabulary can cross: before a space mark
and around line breaks. The distinct words of a batch that are not known yet
become one flat array of symbols. Each round finds the best pair of every
word, merges it from the left in all words at once and compacts the array,
until no pair is left. In long words, such as lines of Chinese text or encoded
data, each pair competes only with those near enough to affect it, so that the
number of rounds doesn't grow with the word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import sentencepiece_model_pb2

from quarry.llm.words import slices
from quarry.sources.tables import read_table

SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_NONE = np.iinfo(np.int64).max
# Words whose pieces a task remembers; beyond it starts afresh.
REMEMBERED_WORDS = 500_000
# Words of more characters merge in many places per round.
LONG_WORD = 128


class _PairTable:
    """Fixed positions of 64-bit keys: each key lies in one of two slots, so a
    whole array is looked up with two reads per value."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(10, int(len(keys)).bit_length() + 1)
        self.factors = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
        self.keys = np.full((2, 1 << self.bits), -1, np.int64)
        self.rows = np.full((2, 1 << self.bits), -1, np.int64)
        slots = [self._slots(keys, side).tolist() for side in (0, 1)]
        place: tuple[dict[int, int], dict[int, int]] = ({}, {})
        for row in range(len(keys)):
            side = 0
            for _ in range(1000):
                slot = slots[side][row]
                place[side][slot], row = row, place[side].get(slot, -1)
                if row < 0:
                    break
                side = 1 - side
            else:
                raise ValueError("the pairs do not fit; widen the table")
        for side in (0, 1):
            at, rows = np.array([*place[side].items()], np.int64).reshape(-1, 2).T
            self.keys[side][at], self.rows[side][at] = keys[rows], rows

    def _slots(self, keys: np.ndarray, side: int) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(self.factors[side])) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        one, two = self._slots(keys, 0), self._slots(keys, 1)
        return np.where(self.keys[0][one] == keys, self.rows[0][one],
                        np.where(self.keys[1][two] == keys, self.rows[1][two], -1))


class PieceModel:
    """The vocabulary of a byte-fallback BPE model as lookup arrays."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError("the model must be BPE with byte fallback, a space prefix and no normalisation")
        kinds = [p.type for p in proto.pieces]
        if set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("user-defined pieces are not supported")
        self.begin, self.end = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in normal):
            raise ValueError("pieces must not cross words")
        self.byte_ids = np.array([i for i, k in enumerate(kinds) if k == _BYTE], np.int64)

        # Symbols: all pieces, then characters that occur only within pieces.
        symbols = dict(normal)
        for char in sorted(set("".join(normal)) - set(normal)):
            symbols[char] = len(kinds) + len(symbols) - len(normal)
        self.pieces = len(kinds)
        self.extra = {v: k for k, v in symbols.items() if v >= self.pieces}
        self.chars = {k: v for k, v in symbols.items() if len(k) == 1}

        order = {s: r for r, s in enumerate(sorted({-proto.pieces[i].score for i in normal.values()}))}
        rank = {p: order[-proto.pieces[i].score] for p, i in normal.items()}
        pairs = sorted((symbols[p[:k]] << 32 | symbols[p[k:]], rank[p], i)
                       for p, i in normal.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        keys, self.pair_ranks, self.pair_ids = np.array([*pairs, (-1, _NONE, -1)], np.int64).T.copy()
        self.pairs = _PairTable(keys[:-1])
        # A piece that starts or ends a better piece must merge one at a time,
        # since the better one may then come first.
        self.alone = np.zeros(self.pieces, bool)
        for p in normal:
            for k in range(1, len(p)):
                for part in (p[:k], p[k:]):
                    if part in normal and rank[p] <= rank[part]:
                        self.alone[normal[part]] = True
        # Different pieces of one rank take turns as well.
        ids, ranks = np.array([*normal.values()]), np.array([rank[p] for p in normal])
        self.tied = np.zeros(self.pieces, bool)
        self.tied[ids[np.bincount(ranks)[ranks] > 1]] = True
        # Two pieces that grow from places further apart share no character.
        self.reach = 1 << (2 * max(map(len, normal)) - 1).bit_length()

        self.surface = [b""] * self.pieces
        for i, p in enumerate(proto.pieces):
            if p.type == _NORMAL:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == _BYTE:
                self.surface[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == _UNKNOWN:
                self.surface[i] = proto.trainer_spec.unk_surface.encode()
        self.known: dict[str, bytes] = {}
        self.cut = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words until no pair is left."""
        done_symbols, done_words = [], []
        while len(symbols) > 1:
            at = self.pairs.find(symbols[:-1] << 32 | symbols[1:])
            at[word[:-1] != word[1:]] = -1
            ranks = self.pair_ranks[at]
            firsts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[firsts, len(word)])
            best = np.minimum.reduceat(np.r_[ranks, _NONE], firsts)
            live = np.repeat(best < _NONE, lengths)
            done_symbols.append(symbols[~live])
            done_words.append(word[~live])

            take = (at >= 0) & (ranks == np.repeat(best, lengths)[:-1])
            spots = np.flatnonzero(take)
            merged = self.pair_ids[at[spots]]
            # In a run of overlapping pairs every second one merges.
            run = np.r_[True, np.diff(spots) != 1]
            nth = np.arange(len(spots)) - np.maximum.accumulate(np.where(run, np.arange(len(spots)), 0))
            leftmost = np.r_[True, word[spots][1:] != word[spots][:-1]] if len(spots) else run[:0]
            single = np.repeat(self.alone[merged[leftmost]], np.diff(np.r_[np.flatnonzero(leftmost), len(spots)]))
            chosen = leftmost | ((nth % 2 == 0) & ~single)
            spots, merged = spots[chosen], merged[chosen]
            symbols = symbols.copy()
            symbols[spots] = merged
            live[spots + 1] = False
            symbols, word = symbols[live], word[live]
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[self.pairs.find(left << 32 | right)]

    def _merge_long(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Same result as :meth:`_merge`, in few rounds for words of any length.

        A pair can merge before better pairs elsewhere if none of them lies
        within ``reach``: pieces have a greatest length, so what grows there
        never meets what grows here. Equal pairs merge together unless the new
        piece may go on merging at once; then they take turns from the left.
        """
        while len(symbols) > 1:
            at = self.pairs.find(symbols[:-1] << 32 | symbols[1:])
            at[word[:-1] != word[1:]] = -1
            if (at < 0).all():
                break
            ranks, merged = self.pair_ranks[at], self.pair_ids[at]
            margin = np.full(self.reach, _NONE)
            nearby, width = np.concatenate([margin, ranks, margin]), 1
            while width < self.reach:
                nearby = np.minimum(nearby[:-width], nearby[width:])
                width *= 2
            before, after = nearby[:len(ranks)], nearby[self.reach:][:len(ranks)]
            best = (at >= 0) & (ranks <= before) & (ranks <= after)

            goes_on = self.tied.copy()
            spots = np.flatnonzero((at >= 0) & self.alone[merged])
            new = merged[spots]
            follow = np.minimum(self._ranks(symbols[np.maximum(spots - 1, 0)], new),
                                self._ranks(new, symbols[np.minimum(spots + 2, len(symbols) - 1)]))
            goes_on[new[np.minimum(follow, self._ranks(new, new)) <= ranks[spots]]] = True

            # In a run of overlapping pairs every second one merges, as far as
            # all pairs before it are free to merge.
            places = np.arange(len(ranks))
            start = np.maximum.accumulate(np.where(np.r_[True, ranks[1:] != ranks[:-1]], places, 0))
            held = np.cumsum(~best)
            free = held - held[start] + ~best[start] == 0
            chosen = np.flatnonzero(best & np.where(goes_on[merged], ranks < before, free & ((places - start) % 2 == 0)))
            symbols = symbols.copy()
            symbols[chosen] = merged[chosen]
            symbols, word = np.delete(symbols, chosen + 1), np.delete(word, chosen + 1)
        return symbols, word

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        text = "".join(words)
        # Characters outside the vocabulary count down from -1.
        chars = {c: self.chars.get(c, -1 - ord(c)) for c in set(text)}
        symbols = np.fromiter(map(chars.__getitem__, text), np.int64, len(text))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word, long = np.repeat(np.arange(len(words)), lengths), np.repeat(lengths > LONG_WORD, lengths)
        parts = self._merge(symbols[~long], word[~long]), self._merge_long(symbols[long], word[long])
        symbols, word = map(np.concatenate, zip(*parts))
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        odd = np.flatnonzero((symbols < 0) | (symbols >= self.pieces))
        if len(odd):
            # Characters without a piece of their own become bytes.
            spelled = [(self.extra.get(s) or chr(-1 - s)).encode() for s in symbols[odd].tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[odd] = [len(s) for s in spelled]
            symbols, word = np.repeat(symbols, counts), np.repeat(word, counts)
            symbols[np.repeat(np.isin(np.arange(len(counts)), odd), counts)] = self.byte_ids[
                np.frombuffer(b"".join(spelled), np.uint8)]
        ends = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        flat = symbols.astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end ids, packed as in
        :meth:`encode_words`."""
        cut = [self.cut.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = set().union(*cut)
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(words - self.known.keys())
        self.known.update(zip(new, self.encode_words(new)))
        begin, end = (np.uint32(i).tobytes() for i in (self.begin, self.end))
        return [b"".join([begin, *map(self.known.__getitem__, words), end]) for words in cut]

    def decode(self, ids: bytes) -> str:
        """Text of packed ids that :meth:`encode` made."""
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def _coder(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)
        for batch in slices(batches, "text"):
            ids = pieces.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([pieces.decode(i) for i in ids])], ["row", "n_tokens", "token_ids", "decoded"])
        # The Python worker lives on and may run other jobs' tasks next.
        pieces.known.clear()
    return run


def default_model() -> str:
    """Path of the BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str | None = None, text_column: str = "text") -> DataFrame:
    """Encode whole texts and decode the ids again.

    Returns ``row`` (a struct of the input's columns, whatever their names),
    ``n_tokens``, ``token_ids`` (begin and end ids included, packed as
    little-endian unsigned 32-bit integers) and ``decoded``. A null text
    counts as empty and has just the begin and end ids. The model file is
    read where the job is started and travels with the tasks.
    """
    with open(model_path or default_model(), "rb") as file:
        model = file.read()
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, token_ids binary, decoded string"
    return rows.mapInArrow(_coder(model), schema)


def run_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs).select(
        "row.doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
