"""Listing event rules against straightforward Python replays, on the
scale-0.01 tables and on the copy with nulls, repeats and repeated keys."""

import os

import pandas as pd
import pytest

from quarry.plans import listing_events as E
from quarry.plans.listings import listing_documents
from quarry.sources.tables import read_table


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT or v is pd.NA else v


def replay_status(house, events):
    status = {int(r.id): (None if pd.isna(r.status) else int(r.status)) for r in house.itertuples()}
    ev = events[events.kind == "status"].drop_duplicates("event_id").sort_values(["ts", "event_id"])
    out = {}
    for r in ev.itertuples():
        hid = _none(r.house_id)
        to = _none(r.status)
        to = None if to is None else int(to)
        if hid is None or int(hid) not in status:
            out[int(r.event_id)] = (None, False, "unknown_house", None)
            continue
        cur = status[int(hid)]
        if to is None or not 0 <= to <= 3:
            out[int(r.event_id)] = (cur, False, "bad_status", None)
        elif cur in (2, 3):
            out[int(r.event_id)] = (cur, False, "final", None)
        elif to == cur:
            out[int(r.event_id)] = (cur, False, "no_change", None)
        else:
            out[int(r.event_id)] = (cur, True, None, "index" if to == 1 else "remove")
            status[int(hid)] = to
    return out


@pytest.mark.parametrize("folder", _folders())
def test_status_changes_match_replay(spark, folder):
    got = E.apply_status_changes(read_table(spark, folder, "house"),
                                 read_table(spark, folder, "house_events")).collect()
    want = replay_status(_pd(folder, "house"), _pd(folder, "house_events"))
    assert {r.event_id: (r.from_status, r.accepted, r.reason, r.index_op) for r in got} == want


def replay_viewings(house, events):
    ids = set(int(i) for i in house.id)
    ev = events[events.kind.isin(["subscribe", "book", "cancel", "finish"])].drop_duplicates("event_id")
    ev = ev[ev.user_id.notna() & ev.house_id.notna()]
    ev = ev[ev.house_id.astype("int64").isin(ids)].sort_values(["ts", "event_id"])
    rec, views = {}, {}
    for r in ev.itertuples():
        key = (int(r.house_id), int(r.user_id))
        cur = rec.get(key)
        if r.kind == "subscribe":
            if cur is None:
                rec[key] = [1, None, r.ts]
        elif r.kind == "book":
            if cur is not None and cur[0] == 1:
                rec[key] = [2, r.order_time, r.ts]
        elif r.kind == "cancel":
            rec.pop(key, None)
        elif r.kind == "finish":
            if cur is not None:
                rec[key] = [3, cur[1], r.ts]
                views[key[0]] = views.get(key[0], 0) + 1
    return {k: (v[0], _none(v[1]), v[2], views.get(k[0], 0)) for k, v in rec.items()}


@pytest.mark.parametrize("folder", _folders())
def test_viewing_states_match_replay(spark, folder):
    got = E.viewing_states(read_table(spark, folder, "house"),
                           read_table(spark, folder, "house_events")).toPandas()
    want = replay_viewings(_pd(folder, "house"), _pd(folder, "house_events"))
    have = {(int(r.house_id), int(r.user_id)): (int(r.status), _none(r.order_time), r.last_update,
                                                int(r.views_added)) for r in got.itertuples()}
    assert set(have) == set(want)
    for k, v in want.items():
        h = have[k]
        assert h[0] == v[0] and h[3] == v[3], (k, h, v)
        assert (h[1] is None) == (v[1] is None)
        assert pd.Timestamp(h[2]).tz_localize(None) == pd.Timestamp(v[2]).tz_localize(None)


@pytest.mark.parametrize("folder", _folders())
def test_search_index_match_replay(spark, folder):
    house, detail = read_table(spark, folder, "house"), read_table(spark, folder, "house_detail")
    docs = listing_documents(house, detail)
    got = E.sync_search_index(read_table(spark, folder, "house_events"), docs).collect()
    with_doc = {r.house_id for r in docs.select("house_id").collect()}
    ev = _pd(folder, "house_events")
    ev = ev[ev.kind.isin(["index", "remove", "reindex"])].drop_duplicates("event_id").sort_values(["ts", "event_id"])
    index = {}
    for r in ev.itertuples():
        if r.kind not in ("index", "remove") or pd.isna(r.house_id):
            continue
        if not pd.isna(r.retry) and r.retry > 3:
            continue
        hid = int(r.house_id)
        if r.kind == "index":
            if hid in with_doc:
                index[hid] = int(r.event_id)
        else:
            index.pop(hid, None)
    assert {r.house_id: r.last_event_id for r in got} == index
