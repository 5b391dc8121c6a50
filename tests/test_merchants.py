"""Merchant links against a comparison of all pairs."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from quarry.operators import linkage
from quarry.operators.components import connected_groups
from quarry.plans.coupons import ingest_templates
from quarry.plans.merchants import merchant_links, run_merchant_links, run_merchant_merge

FIELDS = ["name", "phone", "address", "business_license_url"]


def folders():
    return [os.path.join(os.environ["TEST_DATA_DIR"], name) for name in ("sf0.01", "odd")]


def plain(text):
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", text.lower()).strip(" ") if text else ""


def near(a, b):
    """Whether one edit or none separates two texts."""
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[start:] == b[start + 1:] or a[start + 1:] == b[start + 1:])


def all_pairs(merchants):
    rows = sorted((m["id"], [plain(m[f]) for f in FIELDS]) for m in merchants)
    out = set()
    for (i, a), (j, b) in combinations(rows, 2):
        agree = [bool(x and y) and (near(x, y) if n == 0 else x == y) for n, (x, y) in enumerate(zip(a, b))]
        if any(agree):
            out.add((i, j, *agree, sum(agree)))
    return out


@pytest.mark.parametrize("folder", folders(), ids=["sf0.01", "odd"])
def test_links_match_all_pairs(spark, folder):
    merchants = [r.asDict() for r in spark.read.parquet(f"{folder}/merchants.parquet").collect()]
    found = [tuple(r) for r in run_merchant_links(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == all_pairs(merchants)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(linkage.member_pairs, "__defaults__", ("id", 3))
    names = ["Café Sol", " cafe  sol", "Cafe Sol!", "ab", "ba", "a", "", None, "aab", "aaab"]
    rows = [{"id": i, "name": names[i % 10], "phone": "1" if i % 3 else None, "address": " ", "business_license_url": f"u{i // 2}"}
            for i in range(40)]
    table = spark.createDataFrame(rows, "id long, name string, phone string, address string, business_license_url string")
    links = merchant_links(table)
    assert {tuple(r) for r in links.collect()} == all_pairs(rows)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert merchant_links(table.limit(0)).count() == 0


def merged(ids, pairs):
    """Smallest id that each one reaches."""
    root = {i: i for i in ids}
    for _ in ids:
        before = dict(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


@pytest.mark.parametrize("folder", folders(), ids=["sf0.01", "odd"])
def test_merged_businesses(spark, folder):
    merchants, templates = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("merchants", "pass_templates"))
    rows = {m.id: {(f, plain(m[f])) for f in ("name", "business_license_url") if plain(m[f])} for m in merchants.collect()}
    root = merged(rows, [(a, b) for a, b in combinations(rows, 2) if rows[a] & rows[b]])
    records, owned = Counter(root.values()), Counter(root[t.merchant_id] for t in ingest_templates(templates, merchants).collect())
    found = {r.id: tuple(r)[1:] for r in run_merchant_merge(spark, folder).collect()}
    assert found == {i: (r, records[r], owned[r]) for i, r in root.items()}


def test_long_chains_and_random_links(spark):
    draw = random.Random(9)
    order = draw.sample(range(300), 300)
    links = list(zip(order, order[1:])) + [(1000 + draw.randint(0, 99), 1000 + draw.randint(0, 99)) for _ in range(60)] + [(5, 5)]
    want = {a: r for a, r in merged({a for link in links for a in link}, links).items() if a != r}
    found = connected_groups(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == want
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
