"""The daily market and suggestions against plain replays."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from quarry.operators import linkage
from quarry.plans.listing_events import apply_status_changes
from quarry.plans.listing_market import run_listing_suggestions, run_listings_on_market


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def tables(spark, folder):
    return [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("house", "house_events")]


def test_market(spark, folder):
    house, events = tables(spark, folder)
    city = {h.id: h.city_en_name.strip(" ").lower() for h in house.collect()}
    status = {h.id: h.status for h in house.collect()}
    changes = defaultdict(list)
    for c in apply_status_changes(house, events).where("accepted").selectExpr("*", "unix_micros(ts) AS us").collect():
        changes[(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=c.us)).date()].append((c.us, c.event_id, c.house_id, c.to_status))
    want, first, day = {}, dt.date(2026, 10, 1), min([*changes, dt.date(2026, 10, 1)])
    while day <= dt.date(2026, 11, 30):
        opened, closed = Counter(), Counter()
        for _, _, h, to in sorted(changes[day]):
            opened[city[h]] += to == 1
            closed[city[h]] += status[h] == 1
            status[h] = to
        stock = Counter(city[h] for h, s in status.items() if s == 1)
        if day >= first:
            want |= {(c, day): (opened[c], closed[c], stock[c]) for c in set(city.values())}
        day += dt.timedelta(1)
    found = run_listings_on_market(spark, folder).collect()
    assert {(r.city, r.day): tuple(r)[2:] for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("block", [1000, 3])
def test_suggestions(spark, folder, monkeypatch, block):
    monkeypatch.setattr(linkage.member_pairs, "__defaults__", ("id", block))
    house, events = tables(spark, folder)
    status, fans = {h.id: h.status for h in house.collect()}, defaultdict(set)
    for e in events.collect():
        if e.kind == "subscribe" and e.user_id is not None and e.house_id in status:
            fans[e.house_id].add(e.user_id)
    want = {}
    for h, users in fans.items():
        near = sorted((-len(users & other) / len(users | other), s, len(users & other)) for s, other in fans.items()
                      if s != h and status[s] == 1 and users & other)
        want |= {(h, i + 1): (s, n, -share) for i, (share, s, n) in enumerate(near[:5])}
    assert {(r.house_id, r.rank): tuple(r)[2:] for r in run_listing_suggestions(spark, folder).collect()} == want
