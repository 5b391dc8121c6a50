"""Event streams against batch replays, on scale 0.01 and the odd copy."""

import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import Window, functions as F

from quarry import session
from quarry.streaming import events as E
from quarry.streaming.events_sql import EVENT_VALUE_CUBE_SQL
from tests.oracle import assert_same


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def _events(folder):
    ev = pd.read_parquet(os.path.join(folder, "events.parquet")).drop_duplicates()
    return ev.sort_values(["ts", "event_id", "event_type", "value"])


@pytest.mark.parametrize("folder", _folders())
def test_activity_matches_replay(spark, folder):
    got = {r.user_id: (r.activity, pd.Timestamp(r.start), pd.Timestamp(r.end))
           for r in E.run_activity_tracking(spark, folder).collect()}
    ev = _events(folder).dropna(subset=["user_id", "ts", "event_type"])
    state = {}
    for r in ev.itertuples():
        cur = state.get(r.user_id)
        if cur is None:
            state[r.user_id] = (r.event_type, r.ts, r.ts)
        elif r.event_type == cur[0]:
            state[r.user_id] = (cur[0], min(cur[1], r.ts), max(cur[2], r.ts))
        elif r.ts > cur[2]:
            state[r.user_id] = (r.event_type, r.ts, r.ts)
    assert got == {int(k): (v[0], pd.Timestamp(v[1]), pd.Timestamp(v[2])) for k, v in state.items()}


@pytest.mark.parametrize("folder", _folders())
def test_count_windows_match_replay(spark, folder):
    got = {(r.user_id, r.block): (round(r.mean_value, 9), pd.Timestamp(r.first_ts), pd.Timestamp(r.last_ts))
           for r in E.run_count_window_means(spark, folder).collect()}
    ev = _events(folder).dropna(subset=["user_id", "ts", "value"])
    want = {}
    for uid, g in ev.groupby("user_id"):
        vals, ts = g["value"].to_numpy(), g["ts"].to_numpy()
        for b in range(len(g) // 10):
            want[(int(uid), b + 1)] = (round(vals[b * 10:(b + 1) * 10].mean(), 9),
                                       pd.Timestamp(ts[b * 10]), pd.Timestamp(ts[b * 10 + 9]))
    assert got == want


@pytest.mark.parametrize("folder", _folders())
def test_cube_matches_reference_sql(spark, folder):
    assert_same(E.run_event_value_cube(spark, folder), folder, EVENT_VALUE_CUBE_SQL)


def test_restart_keeps_state(spark, sf001):
    first = sorted(map(tuple, E.run_count_window_means(spark, sf001).collect()))
    again = sorted(map(tuple, E.run_count_window_means(spark, sf001).collect()))
    assert first == again


def test_results_do_not_depend_on_files(spark, sf001, tmp_path):
    whole = spark.read.parquet(os.path.join(sf001, "events.parquet"))
    cut = whole.withColumn("_part", F.ntile(4).over(Window.partitionBy(F.lit(1)).orderBy(F.desc("ts"))))
    table = tmp_path / "events.parquet"
    for part in range(1, 5):
        rows = cut.where(F.col("_part") == part).drop("_part").toPandas()
        table.mkdir(exist_ok=True)
        rows.to_parquet(table / f"part-{part}.parquet", coerce_timestamps="us")
        if part == 2:
            # A stream that stops here goes on with the files that follow.
            E.run_activity_tracking(spark, str(tmp_path)).count()
            E.run_count_window_means(spark, str(tmp_path)).count()
    for job in (E.run_activity_tracking, E.run_count_window_means):
        def rounded(df):
            return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
        assert rounded(job(spark, str(tmp_path))) == rounded(job(spark, sf001))


def _write_events(path, rows):
    path.parent.mkdir(exist_ok=True)
    events = pd.DataFrame(rows, columns=["event_id", "user_id", "ts", "event_type", "value"])
    events["ts"] = pd.to_datetime(events["ts"])
    events.to_parquet(path, coerce_timestamps="us")


def test_only_days_with_new_events_are_derived_anew(spark, tmp_path):
    table = tmp_path / "events.parquet"
    _write_events(table / "a.parquet", [(d * 10 + n, 1, f"2026-11-0{d} 10:0{n}:00", "view" if d > 1 else "buy", float(n))
                                        for d in (1, 2, 3) for n in range(7)])
    jobs = {E.run_activity_tracking: ("activity_tracking", "days"),
            E.run_count_window_means: ("count_window_means", "blocks")}

    def files(job):
        name, part = jobs[job]
        found = Path(session.job_folder(spark, name, str(tmp_path)), part).glob("day=*/*.parquet")
        return {(f.parent.name, f.name) for f in found}

    for job in jobs:
        job(spark, str(tmp_path)).count()
    before = {job: files(job) for job in jobs}
    # Late: one more reading on the second day, of another activity.
    _write_events(table / "b.parquet", [(99, 1, "2026-11-02 10:03:30", "buy", 50.0)])
    activity = E.run_activity_tracking(spark, str(tmp_path)).first()
    assert (activity.activity, activity.start.isoformat()) == ("view", "2026-11-02T10:04:00")
    means = {r.block: r.mean_value for r in E.run_count_window_means(spark, str(tmp_path)).collect()}
    assert means == {1: (21 + 0 + 1 + 2) / 10, 2: (3 + 50 + 4 + 5 + 6 + 0 + 1 + 2 + 3 + 4) / 10}
    kept = {job: {day for day, _ in before[job] & files(job)} for job in jobs}
    first, third = (f"day={pd.Timestamp(d).value // 86_400_000_000_000}" for d in ("2026-11-01", "2026-11-03"))
    assert kept == {E.run_activity_tracking: {first, third}, E.run_count_window_means: {first}}


def test_events_that_differ_in_one_column_count_apart(spark):
    rows = [(n % 5, 1.0 if n < 5 else 3.0, f"p{n % 2}") for n in range(10)]
    events = spark.createDataFrame(rows, "event_id long, value double, props string").selectExpr(
        "*", "1L AS user_id", "'view' AS event_type", "timestamp'2026-11-01 10:00:00' AS ts")
    more = events.where("event_id = 0").withColumn("props", F.lit("other"))
    stored = E.readings(events, "value").union(E.readings(events.union(more.limit(1)), "value"))
    means = [E.block_means(E.block_sums(r)) for r in (stored, E.readings(events, "value"))]
    assert means[0].count() == 1 and means[1].first().mean_value == 2.0
    assert stored.distinct().count() == 11
