"""Listing text jobs against plain Python replays."""

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from quarry.plans import listings as L

TOKEN = regex.compile(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{Nd}])+")


def toks(text):
    return [] if text is None or (isinstance(text, float) and math.isnan(text)) else TOKEN.findall(text.lower())


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def _tables(folder):
    house = pd.read_parquet(os.path.join(folder, "house.parquet"))
    detail = pd.read_parquet(os.path.join(folder, "house_detail.parquet"))
    first = detail.sort_values("id").drop_duplicates("house_id")
    return house, detail, first


def _fields(folder):
    house, _, first = _tables(folder)
    out = [(int(r.id), "title", r.title) for r in house.itertuples()]
    known = set(house.id)
    for r in first[first.house_id.isin(known)].itertuples():
        for f in L.INDEX_FIELDS[1:]:
            out.append((int(r.house_id), f, getattr(r, f)))
    return out


@pytest.mark.parametrize("folder", _folders())
def test_postings_match_replay(spark, folder):
    want = {}
    for hid, field, text in _fields(folder):
        pos = defaultdict(list)
        for i, t in enumerate(toks(text)):
            pos[t].append(i)
        for t, p in pos.items():
            want[(t, hid, field)] = (len(p), p)
    got = {(r.term, r.house_id, r.field): (r.tf, list(r.positions))
           for r in L.run_term_postings(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", _folders())
def test_tf_idf_matches_replay(spark, folder):
    _, detail, _ = _tables(folder)
    docs = {int(r.id): Counter(toks(r.description)) for r in detail.itertuples() if isinstance(r.description, str)}
    df = Counter(t for c in docs.values() for t in c)
    n = len(docs)
    want = {(i, t): round(c * math.log((n + 1) / (df[t] + 1)), 9) for i, cs in docs.items() for t, c in cs.items()}
    got = {(r.id, r.term): round(r.weight, 9) for r in L.run_listing_tf_idf(spark, folder).collect()}
    assert got == want


def _docs(folder):
    house, _, first = _tables(folder)
    return house.merge(first, left_on="id", right_on="house_id", suffixes=("", "_d"))


@pytest.mark.parametrize("folder", _folders())
def test_bm25_matches_replay(spark, folder):
    docs = _docs(folder)
    texts = {int(r.house_id): toks(" ".join(x for x in (r.title, r.description) if isinstance(x, str)))
             for r in docs.itertuples()}
    n = len(texts)
    avg = sum(len(t) for t in texts.values()) / n
    df = Counter(t for ts in texts.values() for t in set(ts))
    want = {}
    for q in ["quiet balcony", "mormizel linash", "osklum station"]:
        scores = []
        for hid, ts in texts.items():
            c = Counter(ts)
            s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2
                    / (c[t] + 1.2 * (1 - 0.75 + 0.75 * len(ts) / avg)) for t in set(toks(q)) if c[t])
            if s > 0:
                scores.append((-s, hid))
        for rank, (s, hid) in enumerate(sorted(scores)[:10], 1):
            want[(q, rank)] = (hid, round(-s, 9))
    got = {(r.query, r.rank): (r.house_id, round(r.score, 9)) for r in L.run_score_listings(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", _folders())
def test_autocomplete_matches_replay(spark, folder):
    house, _, first = _tables(folder)
    holders = defaultdict(set)
    for hid, field, text in _fields(folder):
        if field in L.SUGGEST_FIELDS:
            for t in toks(text):
                holders[t].add(hid)
    for r in house.itertuples():
        if isinstance(r.district, str):
            holders[r.district.lower()].add(int(r.id))
    cands = {c: len(h) for c, h in holders.items() if len(c) >= 2 and not c.isdigit()}
    want = {}
    for p in ["mo", "li", "os", "station", "zz"]:
        ranked = sorted((-n, c) for c, n in cands.items() if c.startswith(p))[:5]
        for i, (n, c) in enumerate(ranked, 1):
            want[(p, i)] = (c, -n)
    got = {(r.prefix, r.rank): (r.suggestion, r.doc_count) for r in L.run_listing_autocomplete(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", _folders())
def test_match_listings_matches_replay(spark, folder):
    docs = _docs(folder)
    want = {}
    for r in docs.itertuples():
        if r.status != 1 or not (1000 <= r.price <= 5000):
            continue
        fields = {f: toks(getattr(r, f)) for f in L.INDEX_FIELDS}
        every = set(t for ts in fields.values() for t in ts)
        title = fields["title"]
        must = "mormizel" in fields["title"] or "mormizel" in fields["description"]
        hits = len({"linash", "osklum"} & every)
        phrase = any(a == "mormizel" and b == "mormizel" for a, b in zip(title, title[1:]))
        if must and hits and phrase and "vexdor" not in every:
            want[int(r.house_id)] = hits
    got = {r.house_id: r.should_hits for r in L.run_match_listings(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", _folders())
def test_documents_and_title_metrics(spark, folder):
    docs = _docs(folder)
    got = {r.house_id: list(r.tags) for r in L.run_listing_documents(spark, folder).collect()}
    want = {}
    for r in docs.itertuples():
        tags = r.tags if r.tags is not None else []
        want[int(r.house_id)] = sorted({t.strip(" ").lower() for t in tags if t is not None})
    assert got == want
    house = pd.read_parquet(os.path.join(folder, "house.parquet"))
    metrics = {}
    for r in house.itertuples():
        words = r.title.split()
        city = r.city_en_name.strip(" ").lower()
        m = metrics.setdefault(city, [0, 0, 0, 0])
        m[0] += 1
        m[1] = max(m[1], max((len(w) for w in words), default=0))
        m[2] += sum(w.lower() == "mormizel" for w in words)
        m[3] += len(words)
    got = {r.city: (r.listings, r.longest_word, r.mentions, round(r.mean_words, 9))
           for r in L.run_listing_title_metrics(spark, folder).collect()}
    assert got == {c: (m[0], m[1], m[2], round(m[3] / m[0], 9)) for c, m in metrics.items()}
