"""Course click logs delivered through a message topic.

``parse_clicks`` is pure column expressions, so the same cleaning runs on a
bounded read of the topic and inside streaming queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.functions.timefmt import local_day, parse_local, utc_date
from quarry.operators.ranking import rank_within
from quarry.operators.scan import last_before, prefix_sum
from quarry.sources.tables import read_table

CLICK_OFFSET = "+0800"
CLICK_OFFSET_HOURS = 8
CLICK_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
COURSE_PATH = r"^/class/([0-9]+)\.html$"
# Query parameters that carry the search words of known search sites.
KEYWORD_PARAMS = ["q", "wd", "query", "p"]

CLICK_COLUMNS = ["partition", "offset", "ip", "ts", "day", "course_id", "status_code", "referrer"]


def parse_clicks(records: DataFrame) -> DataFrame:
    """Type every topic record; ``reject_reason`` is null for a well-formed
    line and otherwise ``short``, ``bad_time``, ``bad_request`` or
    ``bad_status``. ``course_id`` is null for paths that are not course
    pages (``/class/<id>.html`` with a non-zero id)."""
    f = F.col("_f")
    path = F.get(F.split(F.get(f, 2), " ", -1), 1)
    status = F.get(f, 3)
    course = F.regexp_extract(path, COURSE_PATH, 1).try_cast("long")
    code = F.when(status.rlike(r"^-?[0-9]+$"), status.try_cast("int"))
    ts = parse_local(F.get(f, 1), CLICK_TIME_PATTERN, CLICK_OFFSET)
    # One struct per record, expanded with inline, so filters on the typed
    # fields stay above the expansion and the line is split once.
    typed = F.struct(
        F.get(f, 0).alias("ip"), ts.alias("ts"),
        F.when(path.rlike(COURSE_PATH) & (course != 0), course).alias("course_id"),
        code.alias("status_code"),
        F.get(f, 4).alias("referrer"), path.alias("path"),
        local_day(ts, CLICK_OFFSET_HOURS).alias("day"),
        F.when(F.size(f) < 5, "short").when(ts.isNull(), "bad_time")
        .when(path.isNull() | (path == ""), "bad_request")
        .when(code.isNull(), "bad_status").alias("reject_reason"))
    return (records
            .select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
            .withColumn("_f", F.split(F.col("value"), "\t", -1))
            .select("partition", "offset", "timestamp", "value", F.inline(F.array(typed))))


def clean_clicks(records: DataFrame) -> DataFrame:
    """Well-formed clicks on course pages, re-delivered copies included."""
    return (parse_clicks(records)
            .filter(F.col("reject_reason").isNull() & F.col("course_id").isNotNull())
            .select(*CLICK_COLUMNS))


def referrer_host(referrer: Column) -> Column:
    """Host of an http(s) referrer that has a path or query after the host
    (bare hosts and ``-`` give null); the host is kept as written."""
    pattern = r"^(?i:https?)://([^/?#:]+)(?::[0-9]+)?(?:/[^?#]|/?\?[^#])"
    return F.when(referrer.rlike(pattern), F.regexp_extract(referrer, pattern, 1))


def search_keyword(referrer: Column) -> Column:
    """URL-decoded (``+`` is a space), trimmed, lower-cased value of the
    first ``q``, ``wd``, ``query`` or ``p`` parameter of the referrer's
    query; null when there is none, empty when its value is empty."""
    query = F.regexp_extract(referrer, r"\?([^#]*)", 1)
    named = F.filter(F.split(query, "&", -1),
                     lambda p: F.get(F.split(p, "=", 2), 0).isin(*KEYWORD_PARAMS))
    first = F.get(named, 0)
    value = F.coalesce(F.get(F.split(first, "=", 2), 1), F.lit(""))
    return F.when(first.isNotNull(), F.lower(F.trim(F.try_url_decode(value))))


def daily_top_keywords(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Per day, search keywords ranked by distinct visitors, ``rank <= n``."""
    words = (clicks.withColumn("keyword", search_keyword(F.col("referrer")))
             .filter(F.col("keyword").isNotNull() & (F.col("keyword") != "")))
    counts = words.groupBy("day", "keyword").agg(F.count_distinct("ip").alias("users"))
    ranked = rank_within(counts, ["day"], [F.desc("users")], n)
    return ranked.select("day", "keyword", "users", F.col("rank").cast("int"))


def course_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("clicks"))


def referrer_clicks(clicks: DataFrame) -> DataFrame:
    return (clicks.withColumn("ref_host", referrer_host(F.col("referrer")))
            .filter(F.col("ref_host").isNotNull())
            .groupBy("day", "ref_host", "course_id").agg(F.count(F.lit(1)).alias("clicks")))


def distinct_click_parts(parsed: DataFrame) -> DataFrame:
    """Per distinct line: its first delivery (by timestamp, partition,
    offset) and the number of copies. Mergeable across batches."""
    first = F.min(F.struct("timestamp", "partition", "offset", "ip", "ts", "course_id"))
    return (parsed.filter(F.col("reject_reason").isNull())
            .groupBy("value").agg(first.alias("first"), F.count(F.lit(1)).alias("copies")))


def merge_distinct_parts(parts: DataFrame) -> DataFrame:
    merged = parts.groupBy("value").agg(F.min("first").alias("first"),
                                        F.sum("copies").cast("long").alias("copies"))
    return merged.select("value", "first.ip", "first.ts", "first.course_id",
                         F.col("first.partition").alias("first_partition"),
                         F.col("first.offset").alias("first_offset"), "copies")


def hourly_parts(clicks: DataFrame) -> DataFrame:
    """Per batch: (hour window, course, ip) with click counts; merged by
    summing clicks and counting distinct ips."""
    return (clicks.groupBy(F.window("ts", "1 hour").alias("w"), "course_id", "ip")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "course_id", "ip", "clicks"))


def merge_hourly(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("window_start", "window_end", "course_id")
            .agg(F.sum("clicks").cast("long").alias("clicks"),
                 F.count_distinct("ip").alias("users")))


def sliding_parts(clicks: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    return (clicks.groupBy(F.window("ts", size, slide).alias("w"), "course_id")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "course_id", "clicks"))


def merge_sliding(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("window_start", "window_end", "course_id")
            .agg(F.sum("clicks").cast("long").alias("clicks")))


def click_sessions(clicks: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per ip: a click more than ``gap_seconds`` after the previous
    one starts a new session (equal times stay together). The previous-click
    time and the running session number are scans split by day, so a very
    active address does not land in one task."""
    day = utc_date(F.col("ts"))
    # Session numbers are assigned per distinct (ip, ts), so every scan has
    # a unique order and clicks at equal times share a session.
    times = clicks.select("ip", "ts").distinct()
    times = last_before(times, ["ip"], ["ts"], day, F.col("ts"), "_prev")
    gap = F.unix_seconds("ts") - F.unix_seconds("_prev")
    times = times.withColumn("_new", F.when(F.col("_prev").isNull() | (gap > gap_seconds), 1).otherwise(0))
    times = prefix_sum(times, ["ip"], ["ts"], day, F.col("_new"), "_session", inclusive=True)
    # Session numbers feed two aggregates below; checkpointing them keeps the
    # ordered scans from running once per consumer.
    times = times.select("ip", "ts", "_session").checkpoint()
    d = clicks.select("ip", "ts", "course_id").join(times, ["ip", "ts"])
    first_seen = (d.groupBy("ip", "_session", "course_id")
                  .agg(F.min("ts").alias("_first")))
    courses = (first_seen.groupBy("ip", "_session")
               .agg(F.sort_array(F.collect_list(F.struct("_first", "course_id"))).alias("_c"))
               .select("ip", "_session", F.transform("_c", lambda s: s["course_id"]).alias("courses")))
    sessions = (d.groupBy("ip", "_session")
                .agg(F.min("ts").alias("session_start"), F.max("ts").alias("_last"),
                     F.count(F.lit(1)).alias("clicks")))
    return (sessions.join(courses, ["ip", "_session"])
            .select("ip", "session_start",
                    (F.col("_last") + F.expr(f"make_dt_interval(0, 0, 0, {gap_seconds})")).alias("session_end"),
                    "clicks", "courses"))


def topic_records(clicks: DataFrame, topic: str) -> DataFrame:
    """Kafka-shaped records: course id as key, the click as JSON value."""
    payload = F.to_json(F.struct("ip", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("ts"),
                                 "day", "course_id", "status_code", "referrer"))
    return clicks.select(F.col("course_id").cast("string").alias("key"),
                         payload.alias("value"), F.lit(topic).alias("topic"))


def run_daily_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return daily_top_keywords(clean_clicks(read_table(spark, folder, "click_feed")))
