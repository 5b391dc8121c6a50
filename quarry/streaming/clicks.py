"""Streaming jobs over the click topic.

Each job reads the topic as a stream with its own checkpoint, runs until it
has caught up (``availableNow``) and keeps its result in a durable table:
per-batch deltas for counters and windows (see ``counters``), a Parquet sink
for watermarked windows. Running a job again resumes from its checkpoint, so
a restart neither loses nor double-counts a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import clicks as C
from quarry.session import job_folder, run_folder
from quarry.sources.tables import read_table, stream_table_any
from quarry.streaming.counters import delta_writer, read_counters, read_deltas, run_until_caught_up

TOPIC = "click_feed"
PROGRESS = ("batch_id long, input_rows long, input_rows_per_second double, "
            "processed_rows_per_second double, trigger_ms long, add_batch_ms long")


def click_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The click topic as a stream of Kafka-shaped records."""
    return stream_table_any(spark, folder, TOPIC, files_per_trigger)


def _deltas_job(spark: SparkSession, folder: str, job: str, aggregate) -> str:
    root = job_folder(spark, job, folder)
    run_until_caught_up(click_stream(spark, folder), delta_writer(f"{root}/deltas", aggregate),
                        f"{root}/checkpoint")
    return f"{root}/deltas"


def run_clean_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded read of the topic; malformed lines are written to a
    quarantine with their reason in the same pass as the clean rows."""
    out = job_folder(spark, "clean_clicks", folder)
    parsed = C.parse_clicks(read_table(spark, folder, TOPIC))
    outcome = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
               .when(F.col("course_id").isNull(), "not_course").otherwise("ok"))
    parsed.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    return spark.read.parquet(out).filter(F.col("outcome") == "ok").select(*C.CLICK_COLUMNS)


def day_counters(spark: SparkSession, table: str, day: str) -> DataFrame:
    """All course counters of one day."""
    return read_counters(spark, table, ["day", "course_id"]).filter(F.col("day") == day)


def run_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    table = _deltas_job(spark, folder, "course_clicks",
                        lambda b: C.course_clicks(C.clean_clicks(b)))
    return read_counters(spark, table, ["day", "course_id"])


def run_referrer_clicks(spark: SparkSession, folder: str) -> DataFrame:
    table = _deltas_job(spark, folder, "referrer_clicks",
                        lambda b: C.referrer_clicks(C.clean_clicks(b)))
    return read_counters(spark, table, ["day", "ref_host", "course_id"])


def run_distinct_clicks(spark: SparkSession, folder: str) -> DataFrame:
    table = _deltas_job(spark, folder, "distinct_clicks",
                        lambda b: C.distinct_click_parts(C.parse_clicks(b)))
    return C.merge_distinct_parts(read_deltas(spark, table))


def run_course_clicks_hourly(spark: SparkSession, folder: str) -> DataFrame:
    table = _deltas_job(spark, folder, "course_clicks_hourly",
                        lambda b: C.hourly_parts(C.clean_clicks(b)))
    return C.merge_hourly(read_deltas(spark, table))


def run_course_clicks_sliding(spark: SparkSession, folder: str) -> DataFrame:
    table = _deltas_job(spark, folder, "course_clicks_sliding",
                        lambda b: C.sliding_parts(C.clean_clicks(b)))
    return C.merge_sliding(read_deltas(spark, table))


def run_click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    table = _deltas_job(spark, folder, "click_sessions",
                        lambda b: C.distinct_click_parts(C.parse_clicks(b)))
    distinct = (C.merge_distinct_parts(read_deltas(spark, table)).filter(F.col("course_id").isNotNull())
                .select("ip", "ts", "course_id").checkpoint())
    return C.click_sessions(distinct)


def run_course_clicks_watermarked(spark: SparkSession, folder: str,
                                  delay: str = "30 minutes", size: str = "10 minutes") -> DataFrame:
    """Ten-minute windows per course, final once the watermark (latest event
    time minus ``delay``) passes their end; later clicks for a closed window
    are dropped. Append mode writes each window once."""
    root = job_folder(spark, "course_clicks_watermarked", folder)
    clicks = C.clean_clicks(click_stream(spark, folder)).withWatermark("ts", delay)
    windows = (clicks.groupBy(F.window("ts", size).alias("w"), "course_id")
               .agg(F.count(F.lit(1)).alias("clicks"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "course_id", "clicks"))
    query = (windows.writeStream.outputMode("append").format("parquet")
             .option("path", f"{root}/windows").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{root}/windows")


def _per_batch(batch: DataFrame) -> DataFrame:
    parsed = C.parse_clicks(batch)
    records = parsed.select(F.count(F.lit(1))).scalar()
    return (parsed.groupBy("status_code").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("records", records))


def run_clicks_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Record count and count per status code of each micro-batch alone."""
    root = job_folder(spark, "clicks_per_batch", folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        (_per_batch(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{root}/batches/batch={batch_id}"))

    run_until_caught_up(click_stream(spark, folder, files_per_trigger=1), write, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/batches").select("batch_id", "records", "status_code", "count")


def run_stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Progress of a fresh run of the course-counter stream: per
    micro-batch input rows, rates and durations as reported by Spark.

    Spark keeps the last reports of a stream only, so each batch first stores
    those of the batches before it."""
    root = run_folder(spark, "stream_progress")
    count = delta_writer(f"{root}/deltas", lambda b: C.course_clicks(C.clean_clicks(b)))
    stored = -1

    def store(query: StreamingQuery) -> None:
        nonlocal stored
        rows = [(int(p["batchId"]), int(p["numInputRows"]),
                 float(p.get("inputRowsPerSecond") or 0.0), float(p.get("processedRowsPerSecond") or 0.0),
                 int(p.get("durationMs", {}).get("triggerExecution", 0)),
                 int(p.get("durationMs", {}).get("addBatch", 0)))
                for p in query.recentProgress if int(p["batchId"]) > stored]
        if rows:
            spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("append").parquet(f"{root}/progress")
            stored = rows[-1][0]

    def write(batch: DataFrame, batch_id: int) -> None:
        for query in spark.streams.active:
            if query.name == root:
                store(query)
        count(batch, batch_id)

    spark.createDataFrame([], PROGRESS).write.parquet(f"{root}/progress")
    store(run_until_caught_up(click_stream(spark, folder, files_per_trigger=1), write, f"{root}/checkpoint", name=root))
    return spark.read.schema(PROGRESS).parquet(f"{root}/progress")


def publish_clicks(stream: DataFrame, topic: str, checkpoint: str,
                   kafka_servers: str | None = None, path: str | None = None):
    """Publish cleaned clicks as JSON records: to Kafka when servers are
    given (needs the Kafka connector), else as JSON files in ``path``."""
    records = C.topic_records(C.clean_clicks(stream), topic)
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    if kafka_servers:
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                  .option("topic", topic))
    else:
        writer = writer.format("json").option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_clicks_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    root = job_folder(spark, "clicks_to_topic", folder)
    publish_clicks(click_stream(spark, folder), "course_clicks", f"{root}/checkpoint",
                   path=f"{root}/topic")
    return spark.read.schema("key string, value string, topic string").json(f"{root}/topic")


