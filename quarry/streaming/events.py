"""Streams over the events table: current activity per user, means of
consecutive readings, and a running cube of event values.

Each micro-batch adds its distinct readings, by day, to a table. A second
table holds one small row per user and day (or block of readings); a
micro-batch derives anew only what its days affect, and results are read from
these rows. They depend neither on how events are spread over files nor on how
late they arrive. A replayed micro-batch replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import TimestampNTZType

from quarry.functions.timefmt import utc_date, wall_clock_micros
from quarry.operators.scan import prefix_sum
from quarry.session import job_folder
from quarry.sources.tables import stream_table_any
from quarry.streaming.counters import delta_writer, read_deltas, run_until_caught_up

EVENT_ORDER = ["ts_us", "event_id", "event_type", "value"]
BLOCK = 10
DAY_US = 86_400_000_000
DAY_ACTIVITY = "user_id long, activity string, start_us long, end_us long, changed_us long, day int"
BLOCK_SUMS = "user_id long, block long, n long, total double, first_us long, last_us long, day int"


def _as_instant(df: DataFrame) -> DataFrame:
    """``ts`` as an instant (zone-less times are read as UTC) plus its
    epoch microseconds."""
    if isinstance(df.schema["ts"].dataType, TimestampNTZType):
        df = df.withColumn("ts", F.timestamp_micros(wall_clock_micros(F.col("ts"))))
    return df.withColumn("ts_us", F.unix_micros("ts"))


def readings(batch: DataFrame, *needed: str) -> DataFrame:
    """Distinct events of one micro-batch that have a user, a time and the
    ``needed`` columns. Stored per batch, they are the durable state from
    which the results of any arrival order are the same. ``row`` is a hash of
    all columns: events are repeats only if they are equal in every one."""
    return (_as_instant(batch).dropna(subset=["user_id", "ts", *needed])
            .select("user_id", *EVENT_ORDER, F.xxhash64(*batch.columns).alias("row"),
                    F.floor(F.col("ts_us") / DAY_US).cast("int").alias("day")).distinct())


def day_activity(events: DataFrame) -> DataFrame:
    """Last activity per user and day, its span, and when another activity was
    last seen that day (``changed_us``).

    Applied in time order, an event of the current activity extends it and any
    later event of another one replaces it. So the first event of each instant
    decides, and the span begins after the last event of another activity.
    """
    keys = ["user_id", "day"]
    order = F.struct(F.isnull("event_id").alias("no_id"), "event_id", "event_type", "value")
    steps = events.distinct().groupBy(*keys, "ts_us").agg(F.min_by("event_type", order).alias("activity"))
    latest = steps.groupBy(*keys, "activity").agg(F.max("ts_us").alias("latest"))
    # One entry per kind of activity.
    users = latest.groupBy(*keys).agg(F.max_by("activity", "latest").alias("activity"), F.max("latest").alias("end_us"),
                                      F.sort_array(F.collect_list("latest"), False).alias("ends"))
    users = users.select(*keys, "activity", "end_us", F.get("ends", F.lit(1)).alias("changed_us"))
    spans = steps.drop("activity").join(users, keys).where("changed_us is null or ts_us > changed_us")
    return spans.groupBy(*keys).agg(F.first("activity").alias("activity"), F.min("ts_us").alias("start_us"),
                                    F.first("end_us").alias("end_us"), F.first("changed_us").alias("changed_us"))


def current_activity(days: DataFrame) -> DataFrame:
    """Last activity per user and its span, from the rows of each day."""
    # One entry per day.
    users = days.groupBy("user_id").agg(
        F.max_by("activity", "day").alias("activity"), F.max("end_us").alias("end_us"),
        F.collect_list(F.struct("activity", "start_us", "end_us", "changed_us")).alias("days"))
    others = F.transform("days", lambda d: F.when(d["activity"] == F.col("activity"), d["changed_us"])
                         .otherwise(d["end_us"]))
    starts = F.transform("days", lambda d: F.when(F.col("changed").isNull() | (d["start_us"] > F.col("changed")),
                                                  d["start_us"]))
    return users.withColumn("changed", F.array_max(others)).select(
        "user_id", "activity", F.array_min(starts).alias("start_us"), "end_us")


def block_sums(events: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Running count and sum of every ``BLOCK`` consecutive readings per user:
    one row per block and day with readings in it, as of the end of that day.

    ``earlier`` holds such rows of days before all ``events``; each user goes
    on from the last of them. Users are scanned day by day, with the count of
    earlier days carried in.
    """
    rows = events.distinct().select("user_id", *EVENT_ORDER, "row", "day", F.lit(1).cast("long").alias("readings"))
    if earlier is not None:
        last = earlier.groupBy("user_id").agg(F.max_by(F.struct(*earlier.columns), F.struct("block", "n")).alias("r"))
        # The open block so far counts as one reading that stands for all
        # readings until then; day null marks it and sorts first.
        rows = rows.unionByName(last.select(
            "user_id", F.col("r.first_us").alias("ts_us"), F.col("r.total").alias("value"),
            ((F.col("r.block") - 1) * BLOCK + F.col("r.n")).alias("readings")), allowMissingColumns=True)
    order = ["ts_us", F.asc_nulls_last("event_id"), "event_type", "value", "row"]
    placed = prefix_sum(rows, ["user_id"], order, F.coalesce("day", F.lit(-2**31)), F.col("readings"), "pos",
                        inclusive=True)
    # Summed in order, so that a rerun gives the same last digit.
    blocks = placed.groupBy("user_id", (F.floor((F.col("pos") - 1) / BLOCK) + 1).cast("long").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "day", "value", "ts_us"))).alias("rows"))
    days = blocks.select("*", F.explode(F.array_distinct(F.filter("rows.day", F.isnotnull))).alias("day"))
    days = days.withColumn("rows", F.filter("rows", lambda r: r["day"].isNull() | (r["day"] <= F.col("day"))))
    last_row = F.element_at("rows", -1)
    return days.select(
        "user_id", "block", (last_row["pos"] - (F.col("block") - 1) * BLOCK).alias("n"),
        F.aggregate("rows", F.lit(0.0), lambda total, r: total + r["value"]).alias("total"),
        F.get("rows", F.lit(0))["ts_us"].alias("first_us"), last_row["ts_us"].alias("last_us"), "day")


def block_means(sums: DataFrame) -> DataFrame:
    """Mean of every full block."""
    return sums.where(F.col("n") == BLOCK).select(
        "user_id", "block", (F.col("total") / BLOCK).alias("mean_value"), "first_us", "last_us")


def cube_parts(batch: DataFrame) -> DataFrame:
    """Per-batch partial cube over (event_type, day): row count, value sum
    and value count per grouping, mergeable by summing."""
    ts = batch.schema["ts"].dataType
    day = F.to_date("ts") if isinstance(ts, TimestampNTZType) else utc_date(F.col("ts"))
    return (batch.withColumn("day", day).cube("event_type", "day")
            .agg(F.grouping_id().cast("long").alias("grouping_id"), F.count(F.lit(1)).alias("rows"),
                 F.sum("value").alias("value_sum"), F.count("value").alias("value_n")))


def merge_cube(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("event_type", "day", "grouping_id")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.try_divide(F.sum("value_sum"), F.sum("value_n")).alias("mean_value")))


# ---------------------------------------------------------------- jobs

def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table_any(spark, folder, "events")


def _write_days(rows: DataFrame, table: str, mode: str) -> None:
    """Write ``rows`` by day; ``dynamic`` replaces only the days they have."""
    (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("day").parquet(table))


def _store_readings(batch: DataFrame, batch_id: int, root: str, *needed: str) -> tuple[DataFrame, list[int]]:
    """Store the readings of a micro-batch. Returns all readings stored until
    then and the days that the micro-batch has readings of."""
    spark, table = batch.sparkSession, f"{root}/readings"
    new = readings(batch, *needed)
    _write_days(new, f"{table}/batch_id={batch_id}", "static")
    stored = spark.read.schema(new.schema.add("batch_id", "long")).parquet(table).where(F.col("batch_id") <= batch_id)
    days = stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()
    return stored.drop("batch_id"), sorted(d.day for d in days)


def _day_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table of small rows by day, made empty where there is none."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("day").parquet(table)
    return spark.read.schema(schema).parquet(table)


def run_activity_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current activity with its start and end."""
    root = job_folder(spark, "activity_tracking", folder)

    def update(batch: DataFrame, batch_id: int) -> None:
        stored, days = _store_readings(batch, batch_id, root, "event_type")
        if days:
            _write_days(day_activity(stored.where(F.col("day").isin(days))), f"{root}/days", "dynamic")

    run_until_caught_up(_stream(spark, folder), update, f"{root}/checkpoint")
    return current_activity(_day_table(spark, f"{root}/days", DAY_ACTIVITY)).select(
        "user_id", "activity", F.timestamp_micros("start_us").alias("start"), F.timestamp_micros("end_us").alias("end"))


def run_count_window_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every ten consecutive readings per user. A late reading moves
    those after it, so blocks are derived anew from its day on."""
    root = job_folder(spark, "count_window_means", folder)

    def update(batch: DataFrame, batch_id: int) -> None:
        stored, days = _store_readings(batch, batch_id, root, "value")
        if days:
            earlier = _day_table(batch.sparkSession, f"{root}/blocks", BLOCK_SUMS).where(F.col("day") < days[0])
            _write_days(block_sums(stored.where(F.col("day") >= days[0]), earlier), f"{root}/blocks", "dynamic")

    run_until_caught_up(_stream(spark, folder), update, f"{root}/checkpoint")
    return block_means(_day_table(spark, f"{root}/blocks", BLOCK_SUMS)).select(
        "user_id", "block", "mean_value", F.timestamp_micros("first_us").alias("first_ts"),
        F.timestamp_micros("last_us").alias("last_ts"))


def run_event_value_cube(spark: SparkSession, folder: str) -> DataFrame:
    root = job_folder(spark, "event_value_cube", folder)
    run_until_caught_up(_stream(spark, folder), delta_writer(f"{root}/deltas", cube_parts),
                        f"{root}/checkpoint")
    return merge_cube(read_deltas(spark, f"{root}/deltas"))
