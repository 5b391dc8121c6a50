"""Progress rows of streams with more batches than Spark remembers."""

from quarry.streaming.clicks import run_stream_progress


def test_every_batch_has_a_row(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/click_feed.parquet").limit(70)
    feed.repartition(7).write.parquet(str(tmp_path / "click_feed.parquet"))
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        rows = run_stream_progress(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert sorted(r.batch_id for r in rows if r.input_rows) == list(range(7))
    assert sum(r.input_rows for r in rows) == 70
