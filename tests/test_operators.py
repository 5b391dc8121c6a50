"""Generic operators on small tables the tests build, including odd rows
(nulls, ties, a hot key), against plain computations."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.ranges import range_join
from quarry.operators.ranking import global_positions
from quarry.operators.scan import keyed_positions, last_before, prefix_sum
from quarry.operators.sizing import spread_for_fitting
from quarry.operators.skew import salted_count, salted_distinct_count, skew_join, spread_join


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None, "c"])
        out.append((i, key, rnd.randint(0, 20), rnd.choice([None, 1, 2, 3]), f"v{rnd.randint(0, 50)}"))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "id long, k string, day int, x int, v string")


def test_scans_match_python(df, rows):
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    pos, sums, last = {}, {}, {}
    seen, total, prev = {}, {}, {}
    for r in ordered:
        seen[r[1]] = seen.get(r[1], 0) + 1
        pos[r[0]] = seen[r[1]]
        sums[r[0]] = total.get(r[1], 0)
        total[r[1]] = total.get(r[1], 0) + (r[3] or 0)
        last[r[0]] = prev.get(r[1])
        if r[3] is not None:
            prev[r[1]] = r[3]
    order = ["day", "id"]
    got_pos = {r.id: r.pos for r in keyed_positions(df, ["k"], order, F.col("day"), "pos").collect()}
    got_sum = {r.id: r.s for r in prefix_sum(df, ["k"], order, F.col("day"), F.col("x"), "s").collect()}
    got_last = {r.id: r.p for r in last_before(df, ["k"], order, F.col("day"), F.col("x"), "p").collect()}
    assert got_pos == pos and got_sum == sums and got_last == last


def test_global_positions_are_gap_free(df, rows):
    got = {r.id: r.pos for r in global_positions(df, [F.desc("day"), F.asc("id")], "pos").collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])))}
    assert got == want


def test_salted_aggregates_match_plain(df):
    plain = {(r.k,): (r.n, r.d) for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("n"),
                                                             F.count_distinct("v").alias("d")).collect()}
    counts = {(r.k,): r["count"] for r in salted_count(df, ["k"], F.col("id"), 8).collect()}
    distinct = {(r.k,): r.distinct for r in salted_distinct_count(df, ["k"], "v", 8).collect()}
    assert counts == {k: v[0] for k, v in plain.items()}
    assert distinct == {k: v[1] for k, v in plain.items()}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(spark, df, how):
    other = spark.createDataFrame([("hot", 1), ("hot", 2), ("a", 3), ("zz", 4), (None, 5)], "k string, w int")
    plain = sorted(map(tuple, df.join(other, ["k"], how).select("id", "k", "w").collect()), key=repr)
    skewed = sorted(map(tuple, skew_join(df, other, ["k"], how, hot=2).select("id", "k", "w").collect()), key=repr)
    assert skewed == plain


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_matches_plain_join(spark, df, how):
    other = spark.createDataFrame([("hot", 1), ("hot", 2), ("a", 3), ("zz", 4), (None, 5)], "k string, w int")
    plain, spread = (sorted(map(tuple, d.select("id", "k", "w").collect()), key=repr)
                     for d in (df.join(other, ["k"], how), spread_join(df, other, ["k"], "id", how)))
    assert spread == plain


def test_spread_join_deals_a_hot_key_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    rows, lookup = spark.range(4000).withColumn("k", F.lit(1)), spark.createDataFrame([(1, "x")], "k int, w string")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = spread_join(rows, lookup, ["k"], "id")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000 and max(sizes) < 2000


def test_range_join_matches_between(spark):
    rnd = random.Random(3)
    ranges, start = [], 0
    for i in range(300):
        start += rnd.randint(1, 1 << 20)
        end = start + rnd.randint(0, 1 << 22)
        ranges.append((i, start, end))
        start = end + 1
    points = [(j, rnd.randint(0, start + 10) if j % 17 else None) for j in range(2000)]
    pr = spark.createDataFrame(points, "pid long, n long")
    rr = spark.createDataFrame(ranges, "rid long, lo long, hi long")
    got = {r.pid: r.rid for r in range_join(pr, rr, "n", "lo", "hi").collect()}
    want = {}
    for pid, n in points:
        want[pid] = next((rid for rid, lo, hi in ranges if n is not None and lo <= n <= hi), None)
    assert got == want


def test_rows_per_fitting_task_are_bounded(spark):
    counted = spark.range(20_000).groupBy("id").count()
    merged = [n for n in counted.rdd.glom().map(len).collect() if n]
    spread = spread_for_fitting(counted, 20_000, "id", rows_per_task=1_000)
    sizes = spread.rdd.glom().map(len).collect()
    assert max(merged) > 2_000 and max(sizes) < 1_300 and sum(sizes) == 20_000
    assert spread_for_fitting(counted, 1_000, "id", rows_per_task=1_000) is counted
