"""Small files of a topic share a micro-batch."""

import pytest
from pyspark.sql import functions as F

from quarry.session import job_folder
from quarry.streaming import clicks, course_trends


@pytest.mark.parametrize("job, run, table", [
    ("course_trends", course_trends.run_course_clicks_against_history, "live"),
    ("referrer_clicks", clicks.run_referrer_clicks, "deltas"),
    ("course_clicks_sliding", clicks.run_course_clicks_sliding, "deltas")])
def test_many_small_files_are_one_batch(spark, sf0001, tmp_path, job, run, table):
    feed = spark.read.parquet(f"{sf0001}/click_feed.parquet")
    feed.repartition(6).write.parquet(str(tmp_path / "click_feed.parquet"))
    found = run(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, run(spark, sf0001).collect()))
    deltas = spark.read.parquet(f"{job_folder(spark, job, str(tmp_path))}/{table}")
    assert deltas.select(F.count_distinct("batch_id")).first()[0] == 1


def test_windows_with_a_watermark_do_not_depend_on_the_number_of_files(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/click_feed.parquet")
    feed.repartition(6).write.parquet(str(tmp_path / "click_feed.parquet"))
    found, whole = (clicks.run_course_clicks_watermarked(spark, f) for f in (str(tmp_path), sf0001))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
