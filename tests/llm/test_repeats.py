"""Repeated keys against plain counting."""

from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import repeats
from quarry.llm.repeats import is_repeated, lead_to_first, repeated_bits


@pytest.mark.parametrize("expected", [1000, 1 << 29])
def test_filter_knows_all_repeated_keys(spark, monkeypatch, expected):
    monkeypatch.setattr(repeats, "LOT", 1000)
    draw = np.random.default_rng(1)
    keys = draw.integers(0, 2**64, 20_000, np.uint64)
    keys = np.r_[keys, keys[:500]]
    rows = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "key long").repartition(3)
    found = repeated_bits(rows, lambda batches: (b.column("key").to_numpy().view(np.uint64) for b in batches), expected)
    assert is_repeated(found, keys[:500]).all()
    assert is_repeated(found, keys[500:20_000]).mean() < 0.01


def test_keys_lead_to_their_first_place(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    draw = np.random.default_rng(2)
    rows = [(int(k), None if d == 0 else int(d), int(a)) for k, d, a in zip(
        draw.integers(0, 60, 300), draw.integers(0, 50, 300), range(300))] + [(99, i, 0) for i in range(40)] + [(98, 1, 1)]
    places = defaultdict(list)
    for key, doc, at in rows:
        places[key].append((doc, at))
    want = []
    for found in places.values():
        found.sort(key=lambda p: (p[0] is not None, p[0] or 0, p[1]))
        want += [(*p, *found[0]) for p in found if len(found) > 1]
    table = spark.createDataFrame(rows, "key long, doc long, at int")
    assert sorted(map(repr, map(tuple, lead_to_first(table, "key", ["doc", "at"]).collect()))) == sorted(map(repr, want))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
