"""Detail repair, tag demand and price checks against plain replays."""

import os
from collections import defaultdict

import pytest

from quarry.plans.listing_care import price_check, repair_details, run_house_detail_repair, run_listing_price_check, run_tag_demand


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_detail_repair(spark, folder):
    ids, want = {h.id for h in rows(spark, folder, "house")}, []
    for d in rows(spark, folder, "house_detail"):
        off = None not in (d.subway_line_id, d.subway_station_id) and d.subway_station_id // 100 != d.subway_line_id
        station = (None, None) if off else (d.subway_station_id, d.subway_station_name)
        if d.house_id in ids:
            want.append((d.id, d.house_id, d.subway_line_id, d.subway_line_name, *station, off))
    found = run_house_detail_repair(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted(want) and any(w[-1] for w in want)


def test_second_repair_changes_nothing(spark, folder):
    house, detail = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("house", "house_detail"))
    once = repair_details(detail, house).where("removal_reason is null").select(detail.columns)
    twice = repair_details(once, house)
    assert twice.where("repaired OR removal_reason is not null").count() == 0
    assert twice.select(detail.columns).exceptAll(once).count() == 0


def test_tag_demand(spark, folder):
    viewings, tags = defaultdict(set), defaultdict(list)
    for e in rows(spark, folder, "house_events"):
        if e.kind == "finish":
            viewings[e.house_id].add(e.event_id)
    for h in rows(spark, folder, "house"):
        for tag in {t.strip(" ").lower() for t in h.tags or [] if t and t.strip(" ")}:
            tags[tag].append((h.price, len(viewings[h.id])))
    found = {r.tag: tuple(r)[1:] for r in run_tag_demand(spark, folder).collect()}
    assert found == {tag: (len(v), pytest.approx(sum(p for p, _ in v) / len(v)), sum(n for _, n in v),
                           pytest.approx(sum(n for _, n in v) / len(v))) for tag, v in tags.items()}


def test_price_check(spark, folder):
    groups = defaultdict(dict)
    for h in rows(spark, folder, "house"):
        if h.status == 1 and h.price > 0 and h.area > 0:
            groups[h.city_en_name.strip(" ").lower(), h.room][h.id] = h.price / h.area
    want = {}
    for group in groups.values():
        for i, rent in group.items():
            others = [r for j, r in group.items() if j != i]
            mean = pytest.approx(sum(others) / len(others)) if others else None
            want[i] = rent, len(others), mean, pytest.approx(rent / (sum(others) / len(others))) if others else None
    assert {r.house_id: tuple(r)[1:] for r in run_listing_price_check(spark, folder).collect()} == want


def test_own_price_never_changes_similar_rent(spark):
    def check(price):
        rows = [(1, 1, price, 7, "a", 2), (2, 1, 1000, 3, " A", 2), (3, 1, 1100, 7, "A ", 2), (4, 1, 5, 1, "b", 2), (5, 2, 9, 1, "a", 2)]
        table = spark.createDataFrame(rows, "id long, status int, price int, area int, city_en_name string, room int")
        return {r.house_id: (r.similar, r.similar_rent, r.ratio) for r in price_check(table).collect()}
    low, high = check(1), check(2_000_000_000)
    assert low[1][:2] == high[1][:2] and low[1][2] < high[1][2] and low[4] == (0, None, None) and 5 not in low
