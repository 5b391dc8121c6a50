"""Term counts and chi-square tests against plain counting."""

import os
import re
import string
from collections import Counter

import pytest

from quarry.plans.document_terms import STOP_WORDS, run_document_quality_terms


def terms(text):
    words = re.split(r"[ \t\n\x0b\f\r]+", re.sub(f"[0-9{re.escape(string.punctuation)}]", " ", text).lower())
    words = [w for w in words if w and w not in STOP_WORDS]
    return {*words, *map(" ".join, zip(words, words[1:]))}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_and_chi_square(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    labels = {r.doc_id: r.quality == 1 for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r.quality is not None}
    docs = [(labels[r.doc_id], terms(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()
            if r.doc_id in labels and r.text is not None]
    held = {good: Counter(t for g, found in docs if g == good for t in found) for good in (True, False)}
    good, n = sum(g for g, _ in docs), len(docs)
    found = {r.term: tuple(r)[1:] for r in run_document_quality_terms(spark, folder).collect()}
    assert found.keys() == held[True].keys() | held[False].keys()
    for term, (a, b, chi) in found.items():
        c, d = good - a, n - good - b
        below = (a + b) * (c + d) * (a + c) * (b + d)
        assert (a, b) == (held[True][term], held[False][term])
        assert chi == pytest.approx(n * (a * d - b * c) ** 2 / below if below else 0)
