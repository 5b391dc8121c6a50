"""Ranked search against scores computed one by one."""

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import lexical_search
from quarry.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or ""))


def ranked(docs, items, k):
    """(item, rank, doc, score) in plain Python."""
    bags = {i: terms(text) for i, text in docs}
    number, total = sum(1 for b in bags.values() if b), sum(b.total() for b in bags.values())
    held = Counter(t for b in bags.values() for t in b)
    out = []
    for item, text in set(items):
        scores = []
        for doc, bag in bags.items():
            norm = 75 + 25 * bag.total() * number // max(total, 1)
            score = sum(n * math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 12 * norm)) for t, n in terms(text).items() if t in bag)
            scores += [(-score, doc)] if score else []
        out += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("item_bytes", [1 << 20, 300])
def test_same_scores_and_order(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    draw = random.Random(6)
    words = ["River", "été", "x1", "ÉTÉ", "sand-bank", "日本", "a", "The", "the", *(f"w{i}" for i in range(40))]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 20, 60])))) for i in range(0, 900, 3)]
    # Copies, also with other words outside the items, in no order of their ids.
    docs += [(i, docs[7][1]) for i in range(1, 200, 3)] + [(i, "river the " + "zz " * 9) for i in range(2, 200, 3)]
    docs += [(5000, None), (5001, ""), (5002, "?!"), (5003, "river " * 30000)]
    draw.shuffle(docs)
    items = [(i, " ".join(draw.choices(words[:30], k=12))) for i in range(30)] + [(30, None), (31, ""), (32, "unheard"), (1, "river"), (33, "A a a")]
    found = rank_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"),
                           spark.createDataFrame([*items, items[0]], "item_id long, text string"), 20)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
