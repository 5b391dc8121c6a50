"""Live course clicks beside the clicks of earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.plans.clicks import clean_clicks, course_clicks
from quarry.session import job_folder
from quarry.streaming.clicks import click_stream
from quarry.streaming.counters import read_deltas, run_until_caught_up, write_delta

LIVE_FROM = "20261124"


def daily_rates(clicks: DataFrame, name: str) -> DataFrame:
    """Clicks per course, and per day on which the course has any, from counts
    per day and course."""
    total, days = F.sum("clicks"), F.count_distinct("day")
    return clicks.groupBy("course_id").agg(total.alias(f"{name}_clicks"), (total / days).alias(f"{name}_daily"))


def against_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """Courses with both live and past clicks, and the ratio of their daily
    rates: above 1 a course gains interest."""
    both = daily_rates(live, "live").join(daily_rates(history, "past"), "course_id")
    return both.withColumn("ratio", F.col("live_daily") / F.col("past_daily"))


def track_trends(clicks: DataFrame, store: str, live_from: str = LIVE_FROM) -> DataFrame:
    """Take in a stream of click records and compare live with past clicks.

    Clicks before the day ``live_from`` join the table ``history`` however
    late they arrive, later ones the table ``live``. Each micro-batch then
    joins its live courses with the stored history and publishes their
    current figures in ``trends``. Returns the figures of all courses. Both
    tables hold counts per batch, day and course, so a repeated batch
    replaces its own rows and the order of arrival doesn't matter.
    """
    spark = clicks.sparkSession

    def current() -> tuple[DataFrame, DataFrame]:
        return read_deltas(spark, f"{store}/live"), read_deltas(spark, f"{store}/history")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = course_clicks(clean_clicks(batch)).persist()
        write_delta(counts.where(F.col("day") < live_from), batch_id, f"{store}/history")
        write_delta(counts.where(F.col("day") >= live_from), batch_id, f"{store}/live")
        counts.unpersist()
        live, history = current()
        touched = live.where(F.col("batch_id") == batch_id).select("course_id").distinct()
        write_delta(against_history(live.join(touched, "course_id", "left_semi"), history), batch_id, f"{store}/trends")

    run_until_caught_up(clicks, write, f"{store}/checkpoint")
    return against_history(*current())


def run_course_clicks_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """Live against past clicks of every course in the click topic."""
    return track_trends(click_stream(spark, folder), job_folder(spark, "course_trends", folder)).select(
        "course_id", "live_clicks", "live_daily", "past_clicks", "past_daily", "ratio")
