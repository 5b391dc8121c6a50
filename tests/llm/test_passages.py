"""Repeated passages planted in random texts."""

import random
from functools import partial

import pyarrow as pa

from quarry.llm.passages import _chains, cut_repeated_passages, repeated_passages


def test_planted_passages(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(3000)]
    passage, long_passage = draw.choices(vocabulary, k=55), draw.choices(vocabulary, k=120)
    texts, planted = [None, "", "short text"], {}
    for i in range(30):
        before, after = (draw.choices(vocabulary, k=draw.randint(0, 150)) for _ in range(2))
        inner = []
        if i % 3 == 0:
            inner = passage
        elif i % 3 == 1:
            inner = list(long_passage)
            for _ in range(4):
                inner[draw.randrange(120)] = "changed"
            inner[80:82] = ["put", "in", "here"]
        if inner:
            planted[len(texts)] = (len(before), len(before) + len(inner))
        texts.append(draw.choice([" ", "\n"]).join(before + inner + after))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = repeated_passages(docs).collect()
    first = {3, 4}
    assert {r.doc_id for r in found} == set(planted) - first
    for doc, (start, stop) in planted.items():
        covered = {w for r in found if r.doc_id == doc for w in range(r.start, r.stop)}
        if doc not in first:
            assert len(covered & set(range(start, stop))) >= 0.7 * (stop - start)
            assert len(covered - set(range(start, stop))) <= 2
    left = {r["row"]["doc_id"]: r["text"] for r in cut_repeated_passages(docs).collect()}
    assert len(left) == len(texts) and left[3] == texts[3]
    assert " ".join(passage[1:-1]) in left[3].replace("\n", " ") and passage[20] not in left[6].split()
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_between_own_words(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(100_000)]
    shared = [draw.choices(vocabulary, k=55) for _ in range(3)]
    texts = []
    for _ in range(2):
        own = [draw.choices(vocabulary, k=23) for _ in range(2)]
        texts.append(" ".join(shared[0] + own[0] + shared[1] + own[1] + shared[2]))
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    covered = {w for r in found for w in range(r.start, r.stop)}
    assert {r.doc_id for r in found} == {1} and min(r.likeness for r in found) >= 0.8
    assert covered >= {w for a in (0, 78, 156) for w in range(a, a + 55)}


def test_evenly_edited_passages(spark):
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(100_000)]
    texts = []
    for every in (5, 6, 7, 8, 10):
        for _ in range(4):
            passage = draw.choices(vocabulary, k=60)
            edited = [f"edit{len(texts)}x{i}" if i % every == every - 1 else w for i, w in enumerate(passage)]
            texts += [" ".join(draw.choices(vocabulary, k=40) + p + draw.choices(vocabulary, k=40)) for p in (passage, edited)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.copy_of) for r in found} == {(i, i - 1) for i in range(1, len(texts), 2)}
    assert all(r.start <= 41 and r.stop >= 98 for r in found)


def test_passages_of_parts_known_from_others(spark):
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(100_000)]
    texts, whole = [], []
    for edits in (0, 0, 0, 0, 4, 4):
        parts = [draw.choices(vocabulary, k=45) for _ in range(2)]
        passage = parts[0] + parts[1]
        edited = list(passage)
        for i in draw.sample(range(10, 80), edits):
            edited[i] = f"edit{i}"
        whole.append(len(texts) + 3)
        texts += [" ".join(draw.choices(vocabulary, k=30) + p + draw.choices(vocabulary, k=30)) for p in (*parts, passage, edited)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.copy_of) for r in found} == {(i, i - 1) for i in whole}
    assert all(r.start <= 30 and r.stop >= 120 for r in found)


def test_copies_of_whole_texts(spark):
    draw = random.Random(8)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) for n in (60, 49, 80)]
    rows = [(1, texts[0]), (2, texts[0]), (3, texts[1]), (4, texts[1]), (None, texts[2]), (5, texts[2]), (5, texts[2]), (6, ""), (7, "")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).drop("text_key")
    assert sorted(map(tuple, found.collect())) == [(2, 1, 0, 60, 0, 60, 1.0), (5, None, 0, 80, 0, 80, 1.0)]


def test_empty_texts_under_the_id_of_another(spark):
    draw = random.Random(9)
    passage, own = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(2))
    rows = [(1, passage), (2, f"{own} {passage}"), (2, None), (2, ""), (1, "")]
    left = cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["row"]["doc_id"], r.text and r.text.strip()) for r in left if r.text is not None) == sorted(
        [(1, passage), (2, own), (2, ""), (1, "")]) and len(left) == 5


def test_matches_within_one_document_form_no_chain():
    match = pa.struct([("at", pa.int32()), ("first_id", pa.int64()), ("first_key", pa.int64()), ("first_at", pa.int32())])
    own = [{"at": i, "first_id": 7, "first_key": 0, "first_at": 0} for i in range(60)]
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([0]), pa.array([own], pa.list_(match))], ["doc_id", "text_key", "matches"])
    for chains in (_chains, partial(_chains, fewest=2)):
        assert [len(b) for b in chains(iter([batch]))] == [0]


def test_words_repeated_again_and_again_are_one_passage(spark):
    draw = random.Random(10)
    texts = [" ".join([*(f"w{draw.randrange(10**6)}" for _ in range(40)), *["again", "and"] * 150]) for _ in range(4)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1, 2, 3}
    for doc in (1, 2, 3):
        # One row for each of the places in the first text that it leads to.
        own = [(r.start, r.stop, r.copy_of, r.likeness) for r in found if r.doc_id == doc]
        assert (40, 340, 0, 1.0) in own and len(own) <= 3
