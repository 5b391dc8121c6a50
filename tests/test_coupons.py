"""Coupon rules against straightforward Python replays."""

import hashlib
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import coupons as C
from quarry.sources.tables import read_table


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def replay_templates(folder):
    merchants = set(int(i) for i in _pd(folder, "merchants").id)
    out = {}
    for r in _pd(folder, "pass_templates").sort_values("offset").itertuples():
        try:
            v = json.loads(r.value)
        except (ValueError, TypeError):
            continue
        if not isinstance(v, dict) or any(v.get(k) is None for k in ("id", "title", "limit", "start", "end")):
            continue
        if int(v["id"]) not in merchants:
            continue
        key = hashlib.md5(f"{int(v['id'])}_{v['title']}".encode()).hexdigest()
        if key not in out:
            out[key] = dict(limit=int(v["limit"]), has_token=bool(v.get("hasToken") or False),
                            start=pd.Timestamp(v["start"], tz="UTC"), end=pd.Timestamp(v["end"], tz="UTC"),
                            offset=int(r.offset))
    return out


@pytest.mark.parametrize("folder", _folders())
def test_templates_match_replay(spark, folder):
    got = C.ingest_templates(read_table(spark, folder, "pass_templates"),
                             read_table(spark, folder, "merchants")).collect()
    want = replay_templates(folder)
    assert {r.template_id: r.offset for r in got} == {k: v["offset"] for k, v in want.items()}


def replay_claims(folder):
    templates = replay_templates(folder)
    toks = _pd(folder, "pass_tokens")
    tokens = {k: sorted(set(g.token)) for k, g in toks.groupby("template_id")}
    req = _pd(folder, "pass_requests").sort_values(["ts", "request_id"])
    grants = {k: 0 for k in templates}
    out = {}
    for r in req[req.kind == "claim"].itertuples():
        t = templates.get(r.template_id)
        if t is None:
            out[r.request_id] = (False, "unknown_template", None, None)
            continue
        rem = None if t["limit"] == -1 else t["limit"] - grants[r.template_id]
        if not (t["start"] <= r.ts < t["end"]):
            out[r.request_id] = (False, "not_active", None, rem)
            continue
        if t["limit"] != -1 and grants[r.template_id] == t["limit"]:
            out[r.request_id] = (False, "out_of_stock", None, rem)
            continue
        tk = tokens.get(r.template_id, [])
        if t["has_token"] and grants[r.template_id] >= len(tk):
            out[r.request_id] = (False, "no_token", None, rem)
            continue
        token = tk[grants[r.template_id]] if t["has_token"] else None
        grants[r.template_id] += 1
        out[r.request_id] = (True, None, token, None if t["limit"] == -1 else t["limit"] - grants[r.template_id])
    return out


@pytest.mark.parametrize("folder", _folders())
def test_claims_match_replay(spark, folder):
    requests = read_table(spark, folder, "pass_requests")
    templates = C.ingest_templates(read_table(spark, folder, "pass_templates"),
                                   read_table(spark, folder, "merchants"))
    got = C.allocate_claims(requests, templates, read_table(spark, folder, "pass_tokens")).collect()
    want = replay_claims(folder)
    assert {r.request_id: (r.granted, r.reason, r.token, r.remaining) for r in got} == want


@pytest.mark.parametrize("folder", _folders())
def test_redemptions_match_replay(spark, folder):
    requests = read_table(spark, folder, "pass_requests")
    templates = C.ingest_templates(read_table(spark, folder, "pass_templates"),
                                   read_table(spark, folder, "merchants"))
    claims = C.allocate_claims(requests, templates, read_table(spark, folder, "pass_tokens"))
    got = C.redeem_passes(claims, requests).collect()
    granted = {k for k, v in replay_claims(folder).items() if v[0]}
    req = _pd(folder, "pass_requests").sort_values(["ts", "request_id"])
    unused = {}
    want = {}
    for r in req.itertuples():
        key = (r.user_id, r.template_id)
        if r.kind == "claim" and r.request_id in granted:
            unused.setdefault(key, []).append(r.request_id)
        elif r.kind == "redeem":
            passes = unused.get(key, [])
            if len(passes) == 1:
                want[r.request_id] = (True, None, passes.pop())
            else:
                want[r.request_id] = (False, "no_pass" if not passes else "ambiguous", None)
    assert {r.request_id: (r.ok, r.reason, r.pass_request_id) for r in got} == want


@pytest.mark.parametrize("folder", _folders())
def test_available_coupons_match_replay(spark, folder):
    got = {(r.user_id, r.template_id): r.remaining for r in C.run_available_coupons(spark, folder).collect()}
    as_of = pd.Timestamp("2026-11-01", tz="UTC")
    templates = replay_templates(folder)
    claims = replay_claims(folder)
    req = _pd(folder, "pass_requests")
    ts = {r.request_id: r.ts for r in req.itertuples()}
    users = set(req[(req.ts >= as_of) & (req.ts < as_of + pd.Timedelta(days=1))].user_id)
    granted = [(r.user_id, r.template_id) for r in req.itertuples()
               if r.kind == "claim" and claims.get(r.request_id, (False,))[0] and ts[r.request_id] < as_of]
    want = {}
    for key, t in templates.items():
        if not (t["start"] <= as_of <= t["end"]):
            continue
        rem = None if t["limit"] == -1 else t["limit"] - sum(1 for _, k in granted if k == key)
        if rem is not None and rem <= 0:
            continue
        for u in users:
            if (u, key) not in granted:
                want[(int(u), key)] = rem
    assert got == want


@pytest.mark.parametrize("folder", _folders())
def test_wallet_matches_joined_tables(spark, folder):
    names = ["template_id", "title", "merchant_id"]
    requests, merchants = (read_table(spark, folder, t) for t in ("pass_requests", "merchants"))
    passes = requests.where("kind = 'claim'").selectExpr(
        "request_id", "user_id", "template_id", "'t' AS token", "date'2026-11-01' AS assigned_date", "false AS used",
        "CAST(null AS date) AS con_date")
    keys = [r[0] for r in passes.select("template_id").distinct().orderBy("template_id").collect()]
    ids = [r[0] for r in merchants.select("id").distinct().orderBy("id").collect()]
    # Made-up templates: every fifth is unknown, every seventh has an unknown merchant.
    made = [(k, f"title {n}", -1 if n % 7 == 0 else ids[n % len(ids)]) for n, k in enumerate(keys) if k and n % 5]
    frame = spark.createDataFrame(made, "template_id string, title string, merchant_id long")
    got = C.wallet(passes, frame, merchants).select("pass_request_id", "title", "merchant_name").toPandas()
    want = passes.toPandas().merge(pd.DataFrame(made, columns=names), on="template_id").merge(
        merchants.toPandas()[["id", "name"]], left_on="merchant_id", right_on="id")
    assert len(want) and sorted(map(repr, got.itertuples(index=False, name=None))) == sorted(
        map(repr, want[["request_id", "title", "name"]].itertuples(index=False, name=None)))


def test_pairs_are_formed_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(C, "PAIRS_PER_TASK", 500)
    requests = spark.range(200).selectExpr("id AS user_id", "timestamp'2026-11-01 10:00:00' AS ts")
    templates = spark.range(40).selectExpr("string(id) AS template_id", "id AS merchant_id", "'t' AS title", "-1L AS limit",
                                           "date'2026-10-01' AS start", "date'2026-12-01' AS end")
    claims = spark.createDataFrame([(0, "0", True)], "user_id long, template_id string, granted boolean").withColumn(
        "ts", F.lit("2026-10-20 00:00:00").cast("timestamp"))
    formed = []
    join = type(requests).join

    def watched(left, right, on=None, how=None):
        if how == "left_anti":
            formed.extend(r["count"] for r in left.groupBy(F.spark_partition_id()).count().collect())
        return join(left, right, on, how)

    monkeypatch.setattr(type(requests), "join", watched)
    found = C.available_coupons(requests, templates, claims, "2026-11-01 00:00:00")
    assert found.count() == found.distinct().count() == 200 * 40 - 1
    assert sum(formed) == 8000 and max(formed) < 4000
