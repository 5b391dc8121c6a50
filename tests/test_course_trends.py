"""Live and past course clicks against plain counting, in any order of
arrival and across restarts."""

import os
import random
from collections import defaultdict

import pytest

from quarry.plans.clicks import clean_clicks
from quarry.streaming.course_trends import run_course_clicks_against_history, track_trends


def expected(clicks):
    counts = {"live": defaultdict(list), "past": defaultdict(list)}
    for day, course in clicks:
        counts["live" if day >= "20261124" else "past"][course].append(day)
    out = {}
    for course in counts["live"].keys() & counts["past"].keys():
        live, past = counts["live"][course], counts["past"][course]
        rates = len(live) / len(set(live)), len(past) / len(set(past))
        out[course] = (len(live), rates[0], len(past), rates[1], rates[0] / rates[1])
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_topic(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    clicks = clean_clicks(spark.read.parquet(f"{folder}/click_feed.parquet")).select("day", "course_id").collect()
    found = run_course_clicks_against_history(spark, folder).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(clicks)


def test_shuffled_arrival_and_restarts(spark, tmp_path):
    draw = random.Random(8)
    # Click lines made up for the test.
    clicks = [(draw.choice(["2026-11-20", "2026-11-23", "2026-11-24", "2026-11-30"]), draw.randint(1, 5)) for _ in range(80)]
    rows = [(f"10.0.0.1\t{day} 10:00:00\t\"GET /class/{course}.html HTTP/1.1\"\t200\t-".encode(), 0, n)
            for n, (day, course) in enumerate(clicks)]
    draw.shuffle(rows)
    schema = "value binary, partition int, offset long"
    topic, found = tmp_path / "topic", []
    for start in range(0, 80, 20):
        spark.createDataFrame(rows[start:start + 20], schema).selectExpr("*", "timestamp'2026-12-01' AS timestamp").coalesce(1).write.mode("append").parquet(str(topic))
        stream = spark.readStream.schema(spark.read.parquet(str(topic)).schema).parquet(str(topic))
        found = track_trends(stream, str(tmp_path / "store")).collect()
    assert {r.course_id: tuple(r)[1:] for r in found} == expected([(day.replace("-", ""), course) for day, course in clicks])
