"""Intake of server logs that arrive as text files.

The stream's checkpoint is the record of files taken in: each file is read
once, however often the job runs and whatever arrives between runs. Every
micro-batch stores its lines by outcome and adds its counts to a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.timefmt import local_day
from quarry.plans.weblog import LOG_OFFSET_HOURS, parse_access_log
from quarry.sources.files import name_below, stream_text_files
from quarry.sources.tables import is_folder
from quarry.streaming.counters import read_deltas, run_until_caught_up, write_delta

REPORT = ("source_file string, lines long, accepted long, short long, bad_time long, bad_traffic long, late long, "
          "first_ts timestamp, last_ts timestamp")
REASONS = ["short", "bad_time", "bad_traffic"]


def file_report(parsed: DataFrame) -> DataFrame:
    """Counts and time span per file of parsed lines. A line is late if it was
    written on an earlier day than the one in its file's name."""
    reason = F.col("reject_reason")
    ts = F.when(reason.isNull(), F.col("ts"))
    named_day = F.regexp_extract("source_file", r"([0-9]{8})\.log$", 1)
    return parsed.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(reason.isNull()).alias("accepted"),
        *[F.count_if(reason == r).alias(r) for r in REASONS],
        F.count_if(local_day(ts, LOG_OFFSET_HOURS) < named_day).alias("late"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def take_in_logs(spark: SparkSession, files: str, store: str, files_per_batch: int = 1000) -> DataFrame:
    """Take in the log files below ``files`` that are new since the last run.

    Below ``store``, ``lines`` gets the accepted visits (``outcome=ok``) and
    the rejected lines with their file and reason, ``report`` the counts, and
    ``checkpoint`` the names of the files. Returns the report over all runs,
    one row per file that has a line. A file's name is its path below
    ``files``; empty lines don't count.
    """
    lines = (stream_text_files(spark, files, files_per_batch)
             .select(F.col("value").alias("line"), name_below(spark, F.col("path"), files).alias("source_file"))
             .where("line <> ''"))

    def write(batch: DataFrame, batch_id: int) -> None:
        reason = F.col("reject_reason")
        # Accepted lines are kept as visits only.
        parsed = parse_access_log(batch).withColumns({"line": F.when(reason.isNotNull(), F.col("line")),
                                                      "outcome": F.coalesce(reason, F.lit("ok"))})
        stored = f"{store}/lines/batch_id={batch_id}"
        parsed.write.mode("overwrite").partitionBy("outcome").parquet(stored)
        write_delta(file_report(spark.read.schema(parsed.schema).parquet(stored)), batch_id, f"{store}/report")

    if not is_folder(spark, f"{store}/report"):
        write_delta(spark.createDataFrame([], REPORT), -1, f"{store}/report")
    run_until_caught_up(lines, write, f"{store}/checkpoint")
    counts = ["lines", "accepted", *REASONS, "late"]
    return read_deltas(spark, f"{store}/report").groupBy("source_file").agg(
        *[F.sum(c).alias(c) for c in counts], F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
