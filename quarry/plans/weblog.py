"""Web-server access logs: parse, clean, locate and report.

The batch flow is raw line -> typed visit (``parse_access_log``) -> content
visit with region and day (``clean_visits``) -> reports. Every step is a
column expression or a join, so Catalyst sees the whole job: the region
lookup is a binned range join, rankings are windows with a partial limit
before the shuffle, and writes replace whole day partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.net import ipv4_number, url_host
from quarry.functions.timefmt import local_day
from quarry.operators.ranges import range_join
from quarry.operators.ranking import global_positions, rank_within, top_k_per_group
from quarry.operators.skew import salted_distinct_count, skew_join
from quarry.session import job_folder
from quarry.sources.tables import read_table

# The site whose page URLs name content, and the servers' clock offset.
SITE = "http://www.learnhub.example/"
LOG_OFFSET_HOURS = 8
TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
UNDATED = "undated"

PARSED_COLUMNS = ["ip", "ts", "url", "traffic", "source_file"]
VISIT_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "region", "ts", "day"]


# ---------------------------------------------------------------- parsing

def parse_access_log(lines: DataFrame) -> DataFrame:
    """Split each server line on single spaces and type its fields.

    Token 0 is the client address, tokens 3-4 the bracketed time with its
    offset, token 9 the bytes sent and token 11 the quoted page URL (not the
    request path). Every input row comes out once, with ``reject_reason``
    null when it parsed and otherwise ``short`` (under 12 tokens),
    ``bad_time`` or ``bad_traffic``.
    """
    tok = F.col("_tok")
    t3, t4, t9 = F.get(tok, 3), F.get(tok, 4), F.get(tok, 9)
    stamp = F.when(t3.startswith("[") & t4.endswith("]"),
                   F.concat(F.substring(t3, 2, 64), F.lit(" "), F.substring_index(t4, "]", 1)))
    traffic = F.when(t9.rlike(r"^[0-9]+$"), t9.try_cast("long"))
    # The typed fields are built once per line as one struct and expanded
    # with inline: filters on them then stay above the expansion instead of
    # being pushed into the scan with the line split repeated per reference.
    fields = F.struct(
        F.get(tok, 0).alias("ip"),
        F.try_to_timestamp(stamp, F.lit(TIME_PATTERN)).alias("ts"),
        F.translate(F.get(tok, 11), '"', "").alias("url"),
        traffic.alias("traffic"),
        F.size(tok).alias("_n"))
    return (lines.select("line", "source_file", F.split(F.col("line"), " ", -1).alias("_tok"))
            .select("line", "source_file", F.inline(F.array(fields)))
            .withColumn("reject_reason",
                        F.when(F.col("_n") < 12, "short")
                        .when(F.col("ts").isNull(), "bad_time")
                        .when(F.col("traffic").isNull(), "bad_traffic"))
            .select("ip", "ts", "url", "traffic", "source_file", "line", "reject_reason"))


def extract_access_log(lines: DataFrame) -> DataFrame:
    """Accepted typed visits: ip, ts, url, traffic, source_file."""
    return parse_access_log(lines).filter(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS)


# ---------------------------------------------------------------- regions

def with_region(df: DataFrame, ip_ranges: DataFrame, ip: str = "ip") -> DataFrame:
    """Add ``region`` from the range table holding the address's number
    (ends inclusive); ``unknown`` when none does or the text is not IPv4."""
    ranges = ip_ranges.select("start_num", "end_num", F.col("region").alias("_region"))
    points = df.withColumn("_ipnum", ipv4_number(F.col(ip)))
    joined = range_join(points, ranges, "_ipnum", "start_num", "end_num")
    return (joined.withColumn("region", F.coalesce("_region", F.lit("unknown")))
            .drop("_ipnum", "_region", "start_num", "end_num"))


# ---------------------------------------------------------------- cleaning

def clean_visits(parsed: DataFrame, ip_ranges: DataFrame, site: str = SITE) -> DataFrame:
    """Content visits from accepted parsed rows, tagged with ``reject_reason``.

    The URL after ``site`` split on ``/`` gives the path: one segment (also
    empty) is a non-content page, cms ``("", 0)``; two segments with an
    all-digit second give (type as written, id). Anything else is rejected:
    ``not_site``, ``query_string``, ``bad_path`` or ``bad_id``. ``day`` is the
    ``yyyyMMdd`` of the visit on the servers' +08:00 clock.
    """
    rest = F.col("_rest")
    one = ~rest.contains("/")
    second = F.substring_index(rest, "/", -1)
    cms_id = F.when(one, F.lit(0).cast("long")).when(second.rlike(r"^[0-9]+$"), second.try_cast("long"))
    reason = (F.when(rest.isNull(), "not_site")
              .when(rest.contains("?"), "query_string")
              .when(rest.rlike("^[^/]*/[^/]*/"), "bad_path")
              .when(cms_id.isNull(), "bad_id"))
    # As in parsing, the derived fields are one struct expanded with inline,
    # so the accepted-rows filter does not re-derive them from the raw line.
    derived = F.struct(F.when(one, F.lit("")).otherwise(F.substring_index(rest, "/", 1)).alias("cms_type"),
                       cms_id.alias("cms_id"), reason.alias("reject_reason"),
                       local_day(F.col("ts"), LOG_OFFSET_HOURS).alias("day"))
    base = [c for c in parsed.columns if c not in ("cms_type", "cms_id", "reject_reason", "day")]
    out = (parsed.withColumn("_rest", F.when(F.col("url").startswith(site),
                                             F.substring(F.col("url"), len(site) + 1, 1 << 30)))
           .select(*base, F.inline(F.array(derived))))
    return with_region(out, ip_ranges)


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def load_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Clean content visits of the whole log: the shared input of the reports."""
    parsed = extract_access_log(read_table(spark, folder, "access_log"))
    return accepted(clean_visits(parsed, read_table(spark, folder, "ip_ranges"))).select(*VISIT_COLUMNS)


# ---------------------------------------------------------------- reports

def top_content(visits: DataFrame, cms_type: str = "video") -> DataFrame:
    """Visits per (day, content id) of one content type; no row limit."""
    return (visits.filter(F.col("cms_type") == cms_type)
            .groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times")))


def top_content_by_region(visits: DataFrame, n: int = 3, cms_type: str = "video") -> DataFrame:
    """Per (day, region), content ids whose visit count ranks within ``n``
    (SQL rank: ties kept, gaps after ties)."""
    counts = (visits.filter(F.col("cms_type") == cms_type)
              .groupBy("day", "region", "cms_id").agg(F.count(F.lit(1)).alias("times")))
    ranked = rank_within(counts, ["day", "region"], [F.desc("times")], n, "times_rank")
    return ranked.select("day", "region", "cms_id", "times", F.col("times_rank").cast("int"))


def visits_by_region(parsed: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Lines and distinct client addresses per region."""
    return (with_region(parsed, ip_ranges).groupBy("region")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("ip").alias("visitors")))


def top_urls_per_host(parsed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested absolute URLs of each (lower-cased) host,
    ties by URL; map-side partial limits keep a dominant host cheap."""
    counts = (parsed.withColumn("host", F.lower(url_host(F.col("url"))))
              .filter(F.col("host").isNotNull())
              .groupBy("host", "url").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k_per_group(counts, ["host"], [F.desc("count"), F.asc("url")], k)
    return ranked.select("host", "url", "count", F.col("rank").cast("int"))


def visits_cube(visits: DataFrame) -> DataFrame:
    """Visits and traffic for every grouping of (day, region, cms_type);
    ``grouping_id`` has day as the high bit, 1 meaning rolled up."""
    return (visits.cube("day", "region", "cms_type")
            .agg(F.grouping_id().cast("long").alias("grouping_id"),
                 F.count(F.lit(1)).alias("visits"),
                 F.sum("traffic").cast("long").alias("traffic")))


def daily_unique_visitors(visits: DataFrame) -> DataFrame:
    return (visits.groupBy("day", "cms_type")
            .agg(F.count_distinct("ip").alias("visitors"), F.count(F.lit(1)).alias("visits")))


def visitor_sketches(visits: DataFrame, lg_k: int = 12) -> DataFrame:
    """One mergeable HLL sketch of client addresses per (day, cms_type).
    Sketches of disjoint inputs combine with ``hll_union_agg``, so daily
    sketches can be stored and rolled up without rescanning visits."""
    return (visits.groupBy("day", "cms_type")
            .agg(F.hll_sketch_agg("ip", lg_k).alias("sketch"),
                 F.count(F.lit(1)).alias("visits")))


def approx_daily_visitors(visits: DataFrame) -> DataFrame:
    return visitor_sketches(visits).select(
        "day", "cms_type", F.hll_sketch_estimate("sketch").alias("visitors_approx"), "visits")


def traffic_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of bytes per content type;
    rank error at most ``n / accuracy``."""
    q = F.percentile_approx("traffic", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (visits.groupBy("cms_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("cms_type", "n", *[F.get("_q", i).cast("long").alias(c)
                                        for i, c in enumerate(["p25", "p50", "p75", "p99"])]))


def content_key_skew(visits: DataFrame) -> DataFrame:
    """Visits and share of all rows per content key, ranked: the hot-key
    report to read before choosing salting or a skew join."""
    counts = visits.groupBy("cms_type", "cms_id").agg(F.count(F.lit(1)).alias("visits"))
    # The ranked counts are checkpointed inside global_positions, so the
    # total is summed from that small table instead of rescanning visits.
    ranked = global_positions(counts, [F.desc("visits"), F.asc("cms_type"), F.asc("cms_id")], "rank")
    total = ranked.select(F.sum("visits")).scalar()
    return ranked.select("cms_type", "cms_id", "visits",
                         (F.col("visits") / total).alias("share"), "rank")


def prefix_selectivity(df: DataFrame, col: str, lengths: list[int]) -> DataFrame:
    """Distinct prefixes of ``col`` divided by rows, for each prefix length:
    how well an index on the first n characters would tell rows apart. One
    pass computes every length."""
    aggs = [F.count_distinct(F.substring(F.col(col), 1, n)).alias(f"d{n}") for n in lengths]
    wide = df.filter(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("length"), F.col(f"d{n}").alias("distinct_prefixes"), F.col("rows"),
                 (F.col(f"d{n}") / F.col("rows")).alias("selectivity")) for n in lengths])))


def visits_with_content_totals(visits: DataFrame, hot: int = 16) -> DataFrame:
    """Every visit with its content key's total visits and share of all
    visits. The per-key totals are joined back with the ``hot`` busiest keys
    broadcast and the rest shuffled, so the video with a tenth of all lines
    does not send its rows to one task (a window over the key would)."""
    keys = ["cms_type", "cms_id"]
    totals = visits.groupBy(*keys).agg(F.count(F.lit(1)).alias("content_visits")).checkpoint()
    grand = totals.select(F.sum("content_visits")).scalar()
    joined = skew_join(visits, totals, keys, "inner", hot)
    return joined.select("ip", "ts", "day", *keys, "content_visits",
                         (F.col("content_visits") / grand).alias("share"))


def content_visitors(visits: DataFrame) -> DataFrame:
    """Visits and exact distinct visitors per content key. Distinct
    addresses are counted in slices salted by the address, so the hot video
    (a tenth of all lines) is split over many tasks."""
    counts = visits.groupBy("cms_type", "cms_id").agg(F.count(F.lit(1)).alias("visits"))
    distinct = salted_distinct_count(visits, ["cms_type", "cms_id"], "ip", name="visitors")
    return counts.join(distinct, ["cms_type", "cms_id"]).select("cms_type", "cms_id", "visits", "visitors")


def visitor_dimension(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gap-free surrogate ids for distinct addresses (ascending text order),
    and visits per (visitor, content) using them. Visits are aggregated per
    address before the join, so only one row per (ip, content) shuffles."""
    # One pass over the visits: per-(ip, content) counts, checkpointed; the
    # distinct addresses for the dimension come from that smaller table.
    per_ip = visits.groupBy("ip", "cms_type", "cms_id").agg(F.count(F.lit(1)).alias("visits")).checkpoint()
    dim = global_positions(per_ip.select("ip").distinct(), [F.asc("ip")], "visitor_id")
    facts = (per_ip.join(dim, "ip")
             .select("visitor_id", "ip", "cms_type", "cms_id", "visits"))
    return dim.select("visitor_id", "ip"), facts


def route_of(visits: DataFrame) -> DataFrame:
    """Route label by ordered rules, first match wins, with a default."""
    route = (F.when(F.col("cms_type") == "video", "video")
             .when(F.col("cms_type").isin("article", "code"), "article")
             .when(F.col("cms_id") == 0, "home")
             .otherwise("other"))
    return visits.withColumn("route", route)


# ---------------------------------------------------------------- writers

def write_day(df: DataFrame, table: str, day: str) -> None:
    """Replace partition ``day=<day>`` of a day-partitioned Parquet table
    with ``df`` (which may be empty, clearing the day). Other days are not
    touched."""
    (df.drop("day").write.mode("overwrite")
     .parquet(f"{table.rstrip('/')}/day={day}"))


# ---------------------------------------------------------------- jobs

def run_access_log_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every line; rejected lines go to a quarantine with a reason and
    the counts of accepted and rejected lines are recorded. The output is
    partitioned by outcome, so the counts come from Parquet metadata of the
    written files rather than from another pass over the log."""
    out = job_folder(spark, "access_log_extract", folder)
    parsed = parse_access_log(read_table(spark, folder, "access_log"))
    tagged = parsed.withColumn("outcome", F.coalesce("reject_reason", F.lit("ok")))
    # One scan writes accepted rows and the quarantine side by side.
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/parsed")
    stored = spark.read.parquet(f"{out}/parsed")
    (stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
     .write.mode("overwrite").parquet(f"{out}/counts"))
    return stored.filter(F.col("outcome") == "ok").select(*PARSED_COLUMNS)


def run_access_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean content visits; rejected rows are written with their reason."""
    out = job_folder(spark, "access_log_clean", folder)
    parsed = extract_access_log(read_table(spark, folder, "access_log"))
    tagged = (clean_visits(parsed, read_table(spark, folder, "ip_ranges"))
              .withColumn("outcome", F.coalesce("reject_reason", F.lit("ok"))))
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/visits")
    return (spark.read.parquet(f"{out}/visits")
            .filter(F.col("outcome") == "ok").select(*VISIT_COLUMNS))


def run_top_content(spark: SparkSession, folder: str) -> DataFrame:
    return top_content(load_visits(spark, folder))


def run_top_content_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return top_content_by_region(load_visits(spark, folder))


def run_visits_by_region(spark: SparkSession, folder: str) -> DataFrame:
    parsed = extract_access_log(read_table(spark, folder, "access_log"))
    return visits_by_region(parsed, read_table(spark, folder, "ip_ranges"))


def run_top_urls_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return top_urls_per_host(extract_access_log(read_table(spark, folder, "access_log")))


def run_visits_cube(spark: SparkSession, folder: str) -> DataFrame:
    return visits_cube(load_visits(spark, folder))


def run_daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return daily_unique_visitors(load_visits(spark, folder))


def run_approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_visitors(load_visits(spark, folder))


def run_traffic_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_quantiles(load_visits(spark, folder))


def run_content_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    return content_key_skew(load_visits(spark, folder))


def run_url_prefix_selectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Selectivity of page-URL prefixes of 10 to 60 characters over all
    parsed lines."""
    parsed = extract_access_log(read_table(spark, folder, "access_log"))
    return prefix_selectivity(parsed, "url", [10, 20, 30, 40, 50, 60])


def run_visits_with_content_totals(spark: SparkSession, folder: str) -> DataFrame:
    return visits_with_content_totals(load_visits(spark, folder))


def run_content_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return content_visitors(load_visits(spark, folder))


def run_visitor_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ip -> visitor_id dimension table and returns the facts."""
    out = job_folder(spark, "visitor_dimension", folder)
    dim, facts = visitor_dimension(load_visits(spark, folder))
    dim.write.mode("overwrite").parquet(f"{out}/dimension")
    return facts


def run_route_access_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """One Parquet folder per route (``route=<name>``); a rerun replaces the
    whole output. Returns rows written and distinct days per route."""
    out = f"{job_folder(spark, 'route_access_by_type', folder)}/routes"
    route_of(load_visits(spark, folder)).write.mode("overwrite").partitionBy("route").parquet(out)
    return (spark.read.parquet(out).groupBy("route")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("day").alias("days")))


def archive_old_days(spark: SparkSession, table: str, archive: str, live: str,
                     cutoff: str, codec: str = "zstd") -> None:
    """Copy day partitions before ``cutoff`` of ``table`` into ``archive``
    (compressed) and write the live snapshot ``live`` with only the later
    days. Both are replaced as a whole, so each row is in one of them also
    after a rerun with another cutoff."""
    stored = spark.read.parquet(table)
    (stored.filter(F.col("day") < cutoff)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("compression", codec).partitionBy("day").parquet(archive))
    (stored.filter(F.col("day") >= cutoff)
     .write.mode("overwrite").partitionBy("day").parquet(live))


def run_archive_old_days(spark: SparkSession, folder: str, cutoff: str = "20261101") -> DataFrame:
    root = job_folder(spark, "archive_old_days", folder)
    table, archive, live = f"{root}/visits", f"{root}/archive", f"{root}/live"
    load_visits(spark, folder).write.mode("overwrite").partitionBy("day").parquet(table)
    archive_old_days(spark, table, archive, live, cutoff)
    # Either side may hold no day at all.
    schema = spark.read.parquet(table).schema
    arch = (spark.read.schema(schema).parquet(archive)
            .groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("archive").alias("location"), "day", "rows"))
    liv = (spark.read.schema(schema).parquet(live).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
           .select(F.lit("live").alias("location"), "day", "rows"))
    return arch.unionByName(liv).withColumn("day", F.col("day").cast("string"))


def daily_weblog_job(spark: SparkSession, lines: DataFrame, ip_ranges: DataFrame,
                     root: str, day: str) -> DataFrame:
    """Parse and clean every line, keep visits of ``day`` (late lines in
    later files included), replace partition ``day`` of ``<root>/visits``
    and of both reports, and quarantine the rejected lines of the day. Lines
    that do not parse count to the day in their file's name; those of files
    without one are quarantined under the day ``undated``."""
    parsed = parse_access_log(lines)
    file_day = F.coalesce(F.nullif(F.regexp_extract("source_file", r"([0-9]{8})(?!.*[0-9]{8})", 1), F.lit("")), F.lit(UNDATED))
    unread = parsed.filter(F.col("reject_reason").isNotNull()).select("line", "source_file", "reject_reason", file_day.alias("day"))
    bad_lines = unread.filter(F.col("day") == day).drop("day")
    write_day(unread.filter(F.col("day") == UNDATED), f"{root}/quarantine", UNDATED)
    good = parsed.filter(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS, "line")
    tagged = clean_visits(good, ip_ranges).filter(F.col("day") == day)
    rejects = (tagged.filter(F.col("reject_reason").isNotNull())
               .select("line", "source_file", "reject_reason"))
    write_day(bad_lines.unionByName(rejects), f"{root}/quarantine", day)
    write_day(accepted(tagged).select(*VISIT_COLUMNS), f"{root}/visits", day)
    stored = spark.read.parquet(f"{root}/visits/day={day}").withColumn("day", F.lit(day))
    write_day(top_content(stored), f"{root}/top_content", day)
    write_day(top_content_by_region(stored), f"{root}/top_content_by_region", day)
    return stored.select(*VISIT_COLUMNS)


def run_daily_weblog_job(spark: SparkSession, folder: str, day: str = "20261103") -> DataFrame:
    return daily_weblog_job(spark, read_table(spark, folder, "access_log"),
                            read_table(spark, folder, "ip_ranges"),
                            job_folder(spark, "daily_weblog_job", folder), day)
