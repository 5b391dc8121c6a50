"""Fuzzy passages that repeat across documents, by collinear chaining.

1. Every document gives seeds: hashes of four neighbouring words, at every
   position, so that a passage with every fifth word changed still has some.
2. Each seed leads to the first document that has it. Seeds of a document that
   lead to the same other document in the same order form chains; gaps cost,
   and a Fenwick tree finds the best predecessor of each link.
3. The parts of a passage may be known from different documents. So where
   neighbouring seeds lead apart, the places that both ends and the middle of
   a span of words lead to are looked up together: they lead to the first
   document that joins the same places at the same distance.
4. Both sides of a chain are aligned word by word around its seeds. What is
   long and alike enough is a repeated passage.

A passage shared by many documents is compared with first occurrences only,
so the work grows with the number of occurrences, not of their pairs. Copies of
whole texts are told by their hashes; only the first is searched for passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.repeats import is_repeated, lead_to_first, repeated_bits
from quarry.llm.storage import saved
from quarry.llm.words import hash_words, mix, runs, slices
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.tables import read_table

SEED_WORDS = 4
MIN_WORDS, MIN_LIKENESS = 50, 0.8
# The fewest seeds that the shortest passage keeps, however its changed words
# lie: they leave one stretch more than there are changes, and each stretch
# has SEED_WORDS - 1 seeds less than words.
CHANGES = round(MIN_WORDS * (1 - MIN_LIKENESS))
MIN_SEEDS = MIN_WORDS - CHANGES - (CHANGES + 1) * (SEED_WORDS - 1)
# Words in a span that leads as a whole. The shorter ones fit into passages
# with changed words near their ends.
SPANS = (MIN_WORDS // 2, MIN_WORDS * 4 // 5, MIN_WORDS)
# Cost of a word between two seeds, on either side, in matched words.
GAP_COST = 0.4
# Seeds this far apart on one diagonal count as one run; alignment looks this
# far beyond the outermost seeds.
REACH = 24

# Bytes of text per seed, roughly.
SEED_BYTES = 6
# Matches are handled in slices of about this many, which bounds memory.
LIST_ITEMS = 100_000

_DOC = "doc_id long, text_key long"
_PASSAGE = f"{_DOC}, copy_of long, start int, stop int, copy_start int, copy_stop int, likeness double"
_CHAIN = (f"{_DOC}, first_id long, first_key long, start int, stop int, first_start int, first_stop int, "
          "runs array<struct<chain: int, at: int, shift: int, length: int>>")


def _found_seeds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of the texts of a batch, the row and the first word of each."""
    words = hash_words(batch.column("text"))
    marks = runs(words.hashes, SEED_WORDS)
    text = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
    whole = text[:len(marks)] == text[len(text) - len(marks):]
    # Of one seed in a row of equal words the first is enough.
    at = np.flatnonzero(whole & np.r_[True, marks[1:] != marks[:-1]][:len(marks)])
    return marks[at], text[at], at - words.bounds[text[at]]


def _seed_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (_found_seeds(batch)[0] for batch in slices(batches, "text"))


def _seeds(batches: Iterator[pa.RecordBatch], repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Seeds of each document that may occur more than once."""
    for batch in slices(batches, "text"):
        marks, doc, at = _found_seeds(batch)
        some = is_repeated(repeated, marks)
        owner = pa.array(doc[some])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(owner), batch.column("text_key").take(owner), pa.array(marks[some].view(np.int64)),
             pa.array(at[some].astype(np.int32))], ["doc_id", "text_key", "seed", "at"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that are copies as a whole, if they are long enough."""
    for batch in slices(batches, "text"):
        words = np.diff(hash_words(batch.column("text")).bounds).astype(np.int32)
        long_ = pa.array(np.flatnonzero(words >= MIN_WORDS))
        stop, start = pa.array(words).take(long_), pa.array(np.zeros(len(long_), np.int32))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n).take(long_) for n in ("doc_id", "text_key", "copy_of")), start, stop, start, stop, pa.array(np.ones(len(long_)))],
            ["doc_id", "text_key", "copy_of", "start", "stop", "copy_start", "copy_stop", "likeness"])


def chain_runs(at: np.ndarray, to: np.ndarray, length: np.ndarray) -> list[list[int]]:
    """Best chains of runs that match ``length`` words at ``at`` to those at
    ``to``. Links of a chain ascend on both sides; each word between two links
    costs GAP_COST. Every run is in one chain."""
    ends = np.unique(to + length)
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    by_end = np.argsort(at + length, kind="stable").tolist()
    score, before = np.zeros(len(at)), np.full(len(at), -1)
    waiting = 0
    for i in np.argsort(at, kind="stable").tolist():
        while waiting < len(by_end) and at[by_end[waiting]] + length[by_end[waiting]] <= at[i]:
            j = by_end[waiting]
            value = (score[j] + GAP_COST * (at[j] + to[j] + 2 * length[j]), j)
            k = int(np.searchsorted(ends, to[j] + length[j])) + 1
            while k < len(tree):
                tree[k] = max(tree[k], value)
                k += k & -k
            waiting += 1
        best, k = (-np.inf, -1), int(np.searchsorted(ends, to[i], "right"))
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (at[i] + to[i])
        score[i] = length[i] + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
    chains, used = [], np.zeros(len(at), bool)
    for i in np.argsort(-score, kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(before[i])
        if chain:
            chains.append(chain[::-1])
    return chains


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the lists of each hold about LIST_ITEMS matches."""
    for batch in batches:
        part = np.cumsum(batch.column("matches").value_lengths().to_numpy(), dtype=np.int64) // LIST_ITEMS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The row of each element of the column ``matches``, and its fields."""
    lists = batch.column("matches")
    fields = lists.flatten()
    return (np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy()),
            dict(zip(fields.type.names, fields.flatten())))


def _found_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Spans of words whose seeds lead apart: first and last seed, with the row
    in the higher bits, and a hash of where the span leads."""
    for batch in _short(batches):
        doc, fields = _lists(batch)
        at = fields["at"].to_numpy().astype(np.int64)
        order = np.lexsort((at, doc))
        order = order[np.r_[True, (np.diff(doc[order]) != 0) | (np.diff(at[order]) != 0)][:len(order)]]
        doc, at = doc[order], at[order]
        lead = mix(fields["first_key"].to_numpy()[order].view(np.uint64)
                   + mix(fields["first_id"].fill_null(-1).to_numpy()[order].view(np.uint64)))
        shift = at - fields["first_at"].to_numpy()[order]
        place = (doc << 32) + at
        step = np.r_[np.diff(place), 2**32][:len(place)]
        apart = np.r_[(lead[1:] != lead[:-1]) | (shift[1:] != shift[:-1]), True][:len(place)]
        # Changed words between two seeds that lead alike lead there as well.
        covers = np.where(apart | (step > REACH), np.minimum(step, SEED_WORDS), step)
        seed = np.repeat(np.arange(len(place)), covers)
        word = place[seed] + np.arange(len(seed)) - np.repeat(np.cumsum(covers) - covers, covers)
        leads_to = mix(lead[seed] + ((word & 0xFFFFFFFF) - shift[seed]).view(np.uint64))
        part = np.r_[0, np.cumsum(apart)][seed]
        parts = []
        for words in SPANS:
            last, middle = (np.minimum(np.searchsorted(word, word + n), len(word) - 1) for n in (words - 1, words // 2))
            i = np.flatnonzero((word[last] == word + words - 1) & (part[last] != part))
            between = np.where(word[middle[i]] == word[i] + words // 2, leads_to[middle[i]], np.uint64(0))
            span = mix(mix(mix(leads_to[i] + np.uint64(words)) + between) + leads_to[last[i]])
            parts.append((word[i], word[i] + words - SEED_WORDS, span))
        yield batch, *(np.concatenate(p) for p in zip(*parts))


def _span_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (span for _, _, _, span in _found_spans(batches))


def _spans(batches: Iterator[pa.RecordBatch], repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spans of each document that may occur more than once."""
    for batch, first, last, span in _found_spans(batches):
        some = is_repeated(repeated, span)
        first, last, span = first[some], last[some], span[some]
        owner = pa.array(first >> 32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(owner), batch.column("text_key").take(owner), pa.array(span.view(np.int64)),
             pa.array((first & 0xFFFFFFFF).astype(np.int32)), pa.array((last & 0xFFFFFFFF).astype(np.int32))],
            ["doc_id", "text_key", "span", "at", "last"])


def _reach(chain: list[tuple[int, int, int]]) -> list[int]:
    """Words on both sides, from and to, that the runs (at, shift, length) of a
    chain are aligned within."""
    (at, shift, _), (end, end_shift, length) = chain[0], chain[-1]
    return [max(0, at - REACH), end + length + REACH, max(0, at + shift - REACH), end + end_shift + length + REACH]


def _joined(chains: list[list[tuple[int, int, int]]]) -> list[tuple[list[int], list[list[tuple[int, int, int]]]]]:
    """Chains to one document, joined where they overlap on both sides, as those
    of a passage that repeats again and again do; with the words they need."""
    out: list[tuple[list[int], list[list[tuple[int, int, int]]]]] = []
    for chain in sorted(chains):
        new = _reach(chain)
        last = out[-1][0] if out else [0, -1, 0, -1]
        if new[0] <= last[1] and new[2] <= last[3] and last[2] <= new[3]:
            last[:] = [min(last[0], new[0]), max(last[1], new[1]), min(last[2], new[2]), max(last[3], new[3])]
            out[-1][1].append(chain)
        else:
            out.append((new, [chain]))
    return out


def _chains(batches: Iterator[pa.RecordBatch], fewest: int = MIN_SEEDS) -> Iterator[pa.RecordBatch]:
    """Chains of at least ``fewest`` matches."""
    schema = None
    for batch in _short(batches):
        out = []
        doc, fields = _lists(batch)
        at, to = fields["at"].to_numpy().astype(np.int64), fields["first_at"].to_numpy().astype(np.int64)
        key = fields["first_key"].to_numpy()
        number = fields["first_id"].fill_null(-1).to_numpy()
        own = ((key == batch.column("text_key").to_numpy()[doc])
               & (number == batch.column("doc_id").fill_null(-1).to_numpy()[doc]))
        order = np.lexsort((at, at - to, key, number, doc))
        order = order[~own[order]]
        # Rows of equal id and text repeat each match.
        order = order[np.r_[True, np.any([np.diff(c[order]) != 0 for c in (doc, key, number, at, to)], 0)][:len(order)]]
        doc, key, number, at, to = doc[order], key[order], number[order], at[order], to[order]
        other = np.r_[True, (np.diff(doc) != 0) | (np.diff(key) != 0) | (np.diff(number) != 0)] if len(at) else at > 0
        new = other | np.r_[True, (np.diff(at - to) != 0) | (np.diff(at) > REACH)] if len(at) else other
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(at)][:len(first)] - 1
        length, seeds = at[last] + SEED_WORDS - at[first], last + 1 - first
        groups = np.flatnonzero(np.r_[other[first], True]) if len(first) else first
        ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
        first_ids = fields["first_id"].take(pa.array(order[first])).to_pylist()
        for a, b in zip(groups.tolist(), groups[1:].tolist()):
            if seeds[a:b].sum() < fewest:
                continue
            x, y, n = at[first[a:b]], to[first[a:b]], length[a:b]
            d = int(doc[first[a]])
            chains = [[(int(x[i]), int(y[i] - x[i]), int(n[i])) for i in chain]
                      for chain in ([[0]] if b - a == 1 else chain_runs(x, y, n))
                      if x[chain[-1]] + n[chain[-1]] - x[chain[0]] + 2 * REACH >= MIN_WORDS and seeds[a:b][chain].sum() >= fewest]
            for words, joined in _joined(chains):
                out.append({"doc_id": ids[d], "text_key": keys[d], "first_id": first_ids[a], "first_key": int(key[first[a]]),
                            **dict(zip(("start", "stop", "first_start", "first_stop"), words)),
                            "runs": [{"chain": c, "at": at_, "shift": shift, "length": size}
                                     for c, chain in enumerate(joined) for at_, shift, size in chain]})
        schema = schema or pa.schema([
            *[(n, pa.int64()) for n in ("doc_id", "text_key", "first_id", "first_key")],
            *[(n, pa.int32()) for n in ("start", "stop", "first_start", "first_stop")],
            ("runs", pa.list_(pa.struct([(n, pa.int32()) for n in ("chain", "at", "shift", "length")])))])
        yield pa.RecordBatch.from_pylist(out, schema)


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the wanted regions of each document."""
    for batch in slices(batches, "text"):
        words = hash_words(batch.column("text"))
        short = (words.hashes >> np.uint64(32)).astype("<u4")
        rows, regions = [], []
        for i, wanted in enumerate(batch.column("regions").to_pylist()):
            own = short[words.bounds[i]:words.bounds[i + 1]]
            rows += [i] * len(wanted)
            regions += [(r["start"], r["stop"], own[r["start"]:r["stop"]].tobytes()) for r in wanted]
        taken = pa.array(rows, pa.int64())
        starts, stops, hashes = zip(*regions) if regions else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(taken), batch.column("text_key").take(taken), pa.array(starts, pa.int32()),
             pa.array(stops, pa.int32()), pa.array(hashes, pa.binary())], ["doc_id", "text_key", "start", "stop", "words"])


def _best_around(equal: np.ndarray, a: int, b: int) -> tuple[int, int]:
    """Widen [a, b) to where matches outweigh mismatches, two for one."""
    value = np.where(equal, 1, -2)
    left = np.cumsum(value[:a][::-1])
    right = np.cumsum(value[b:])
    if len(left) and left.max() > 0:
        a -= int(left.argmax()) + 1
    if len(right) and right.max() > 0:
        b += int(right.argmax()) + 1
    return a, b


def alike_parts(spots: np.ndarray) -> Iterator[np.ndarray]:
    """Longest parts of the matched words ``spots`` that are long and alike
    enough, found again in what is left on either side."""
    left = [spots]
    while left:
        part = left.pop()
        if len(part) < MIN_LIKENESS * MIN_WORDS:
            continue
        # A part from i to j is alike enough if ends[j] >= begins[i].
        count = np.arange(len(part))
        begins, ends = count - MIN_LIKENESS * part, count + 1 - MIN_LIKENESS * (part + 1)
        last = len(part) - 1 - np.searchsorted(np.maximum.accumulate(ends[::-1]), begins - 1e-6)
        size = part[last] + 1 - part
        i = int(size.argmax())
        if size[i] >= MIN_WORDS:
            j = int(last[i]) + 1
            yield part[i:j]
            left += [part[:i], part[j:]]


def _passages(own: np.ndarray, first: np.ndarray, chain: list[tuple[int, int, int]]) -> Iterator[tuple[np.ndarray, int, int]]:
    """Passages around one chain between two lists of words, in which its runs
    (at, shift, length) lie: the own words that are equal, and the span of words
    opposite them."""
    # The word of the first list that each own word equals.
    partner = np.full(len(own), -1)
    for at, shift, length in chain:
        # Own word j lies opposite word j + shift.
        low, high = max(0, -shift), min(len(own), len(first) - shift)
        equal = own[low:high] == first[low + shift:high + shift]
        a, b = _best_around(equal, at - low, at - low + length)
        same = low + a + np.flatnonzero(equal[a:b])
        partner[same] = same + shift
    spots = np.flatnonzero(partner >= 0)
    # Stretches without any match separate passages.
    for stretch in np.split(spots, np.flatnonzero(np.diff(spots) > REACH) + 1):
        for part in alike_parts(stretch):
            yield part, int(partner[part].min()), int(partner[part].max()) + 1


def merge_passages(found: list[tuple[np.ndarray, int, int]]) -> list[tuple[int, int, int, int, float]]:
    """Join passages that overlap on both sides, as long as they stay alike
    enough together: start, stop, copy start, copy stop and likeness of each.

    Where a few words repeat again and again, each repeat leads to the first
    one; together they are one long passage."""
    out: list[list[int]] = []
    for part, c, d in sorted(found, key=lambda p: (p[0][0], p[0][-1], *p[1:])):
        a, b, equal = int(part[0]), int(part[-1]) + 1, len(part)
        if out and a < out[-1][1] and c < out[-1][3] and out[-1][2] < d:
            last = out[-1]
            both, stop = last[4] + int((part >= last[1]).sum()), max(last[1], b)
            if both >= MIN_LIKENESS * (stop - last[0]):
                last[1:] = [stop, min(last[2], c), max(last[3], d), both]
                continue
        out.append([a, b, c, d, equal])
    return [(a, b, c, d, equal / (b - a)) for a, b, c, d, equal in out]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for i, row in enumerate(batch.select(["start", "first_start", "runs", "words", "first_words"]).to_pylist()):
            own, first = np.frombuffer(row["words"], "<u4"), np.frombuffer(row["first_words"], "<u4")
            parts = []
            for _, runs_ in groupby(row["runs"], key=lambda r: r["chain"]):
                chain = [(r["at"], r["shift"], r["length"]) for r in runs_]
                start, stop, first_start, first_stop = _reach(chain)
                near = [(at - start, shift + start - first_start, length) for at, shift, length in chain]
                parts += [(part + start, c + first_start, d + first_start) for part, c, d in _passages(
                    own[start - row["start"]:stop - row["start"]], first[first_start - row["first_start"]:first_stop - row["first_start"]], near)]
            merged = merge_passages(parts)
            rows += [i] * len(merged)
            found += merged
        taken = pa.array(rows, pa.int64())
        columns = list(zip(*found)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(n).take(taken) for n in ("doc_id", "text_key", "first_id")]
            + [pa.array(c, pa.int32()) for c in columns[:4]] + [pa.array(columns[4], pa.float64())],
            ["doc_id", "text_key", "copy_of", "start", "stop", "copy_start", "copy_stop", "likeness"])


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find passages of 50 or more words that an earlier document has too.

    Documents are ordered by id, those without one first. Returns one row per
    passage: ``doc_id``, ``text_key`` (hash of the text if an id stands
    for several texts, else 0), ``start`` and
    ``stop`` (its words, the last excluded), ``copy_of`` (the earlier
    document), ``copy_start``, ``copy_stop`` and ``likeness`` (share of equal
    words, 0.8 or more). A passage with parts from several documents gives
    several rows, which may overlap; overlapping parts from one place of one
    document are one row. Repeats within one document do not count.
    Null and short texts have no passages; rows with equal id and text count
    as one document.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.where("text <> ''").withColumn("text_key", F.xxhash64("text"))
    texts = saved(rows.groupBy("doc_id", "text_key", F.xxhash64(F.lit(1), "text").alias("check"))
                  .agg(F.max(F.octet_length("text")).alias("bytes")), "passage_texts")
    unique = texts.groupBy("doc_id").count().where("count > 1").isEmpty()
    # Later copies of a whole text are known without their seeds.
    firsts = texts.groupBy("text_key", "check").agg(F.min(F.struct("doc_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = texts.join(firsts, ["text_key", "check"]).select(
        F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"), F.col("first.doc_id").alias("copy_of"), F.lit(True).alias("is_copy"))
    copies = saved(copies.where("NOT of_id <=> copy_of"), "passage_copies")
    same_row = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    rows = rows.join(broadcast_if_small(copies), same_row, "left").drop("of_id", "of_key")
    if unique:
        # The id tells documents apart, which spares every seed the hash.
        rows = rows.withColumn("text_key", F.lit(0).cast("long"))
    whole = rows.where("is_copy").mapInArrow(_whole, _PASSAGE)
    rows = rows.where("is_copy is null").select("doc_id", "text_key", "text")

    size = (texts.agg(F.sum("bytes")).first()[0] or 0) // SEED_BYTES
    seeds = rows.mapInArrow(partial(_seeds, repeated=repeated_bits(rows.select("text"), _seed_keys, size)), f"{_DOC}, seed long, at int")
    lead = F.col("first_doc_id").alias("first_id"), F.col("first_text_key").alias("first_key")
    # One list per document, no longer than the document.
    matches = saved(lead_to_first(seeds, "seed", ["doc_id", "text_key", "at"]).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("at", *lead, "first_at")).alias("matches")), "passage_matches")
    spans = matches.mapInArrow(partial(_spans, repeated=repeated_bits(matches, _span_keys, size)), f"{_DOC}, span long, at int, last int")
    together = lead_to_first(spans, "span", ["doc_id", "text_key", "at", "last"]).select(
        "doc_id", "text_key", *lead, F.inline(F.array(*[
            F.struct(F.col(n).alias("at"), F.col(f"first_{n}").alias("first_at")) for n in ("at", "last")])))
    together = together.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("at", "first_id", "first_key", "first_at")).alias("matches"))
    chains = saved(matches.mapInArrow(_chains, _CHAIN).union(
        together.mapInArrow(partial(_chains, fewest=2), _CHAIN)), "passage_chains")

    wanted = chains.select("doc_id", "text_key", F.struct("start", "stop").alias("region")).union(
        chains.select("first_id", "first_key", F.struct("first_start", "first_stop")))
    wanted = wanted.groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key")).agg(
        F.collect_set("region").alias("regions"))
    regions = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")))
    regions = saved(regions.select("doc_id", "text_key", "text", "regions").mapInArrow(
        _regions, f"{_DOC}, start int, stop int, words binary"), "passage_regions")
    earlier = regions.select(F.col("doc_id").alias("r_id"), F.col("text_key").alias("first_key"), F.col("start").alias("first_start"),
                             F.col("stop").alias("first_stop"), F.col("words").alias("first_words"))
    own = regions.select(F.col("doc_id").alias("o_id"), "text_key", "start", "stop", "words")

    def joined(left: DataFrame, right: DataFrame, ids: tuple[str, str], names: list[str]) -> DataFrame:
        same = F.col(ids[0]).eqNullSafe(F.col(ids[1]))
        for n in names:
            same &= left[n] == right[n]
        return left.join(right, same).select(left["*"], *[right[c] for c in right.columns if c not in (*names, ids[1])])

    both = joined(chains, own, ("doc_id", "o_id"), ["text_key", "start", "stop"])
    both = joined(both, earlier, ("first_id", "r_id"), ["first_key", "first_start", "first_stop"])
    found = both.mapInArrow(_align, _PASSAGE).distinct()
    return found.union(whole.distinct())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = hash_words(batch.column("text"))
        texts = batch.column("text").to_pylist()
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            if not spans:
                continue
            raw, kept, at = texts[i].encode(), [], 0
            first, begin = words.bounds[i], words.offsets[i]
            for span in sorted(spans, key=lambda s: (s["start"], s["stop"])):
                a, b = words.starts[first + span["start"]] - begin, words.stops[first + span["stop"] - 1] - begin
                if b > at:
                    kept.append(raw[at:max(at, a)])
                    at = int(b)
            texts[i] = b"".join([*kept, raw[at:]]).decode()
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove from each document (doc_id, text) the passages that an earlier
    one has; the first occurrence stays. Returns ``row`` (a struct of the
    input's columns) and ``text``, the shortened text."""
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key")).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), "text", F.col("doc_id").cast("long").alias("id"),
                       F.xxhash64("text").alias("key"))
    same_text = (F.col("text") != "") & ((F.col("of_key") == 0) | (F.col("key") == F.col("of_key")))
    rows = rows.join(spans, F.col("id").eqNullSafe(F.col("of_id")) & same_text, "left")
    return rows.select("row", "text", "spans").mapInArrow(
        _cut, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all documents that repeat an earlier document."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("text_key")
