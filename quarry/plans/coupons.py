"""Coupon ledger: template ingest, claims, redemptions, wallets, feedback
and merchant checks.

Service requests are an event table ordered by (ts, request_id). Rules that
a service applies one request at a time become positions and previous-event
lookups per key, computed with scans that split hot keys by day (one
template takes a large share of all requests).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.timefmt import utc_date, utc_instant
from quarry.operators.scan import keyed_positions, last_before, prefix_sum
from quarry.operators.sizing import broadcast_if_small
from quarry.operators.skew import spread_join
from quarry.session import job_folder, run_folder
from quarry.sources.tables import read_table

UNLIMITED = -1
PAIRS_PER_TASK = 1_000_000
FEEDBACK_TYPES = ["pass", "app"]
PHONE_PATTERN = r"^1[0-9]{10}$"


def _day_start(col) -> F.Column:
    """A date as the instant of its UTC midnight."""
    return F.timestamp_seconds(F.unix_date(col).cast("long") * 86400)


# ---------------------------------------------------------------- templates

def parse_templates(messages: DataFrame, merchants: DataFrame) -> DataFrame:
    """Decode template messages; ``reject_reason`` is ``bad_json``,
    ``missing_field``, ``unknown_merchant``, ``duplicate`` (a later message
    for a key already published: first write wins) or null."""
    v = F.try_parse_json(F.col("value"))

    def get(path, typ):
        return F.try_variant_get(F.col("_v"), path, typ)

    m = (messages.withColumn("_v", v)
         .select("offset", "ts", "value", F.col("_v").isNull().alias("_bad"),
                 get("$.id", "bigint").alias("merchant_id"), get("$.title", "string").alias("title"),
                 get("$.summary", "string").alias("summary"), get("$.limit", "bigint").alias("limit"),
                 F.coalesce(get("$.hasToken", "boolean"), F.lit(False)).alias("has_token"),
                 get("$.background", "int").alias("background"),
                 F.to_date(F.try_to_timestamp(get("$.start", "string"), F.lit("yyyy-MM-dd"))).alias("start"),
                 F.to_date(F.try_to_timestamp(get("$.end", "string"), F.lit("yyyy-MM-dd"))).alias("end")))
    known = merchants.select(F.col("id").alias("merchant_id"), F.lit(True).alias("_known"))
    m = (m.join(broadcast_if_small(known), "merchant_id", "left")
         .withColumn("template_id", F.lower(F.md5(F.concat(F.col("merchant_id").cast("string"),
                                                            F.lit("_"), F.col("title"))))))
    missing = (F.col("merchant_id").isNull() | F.col("title").isNull() | F.col("limit").isNull()
               | F.col("start").isNull() | F.col("end").isNull())
    m = m.withColumn("reject_reason", F.when(F.col("_bad"), "bad_json").when(missing, "missing_field")
                     .when(F.col("_known").isNull(), "unknown_merchant"))
    firsts = (m.filter(F.col("reject_reason").isNull()).groupBy("template_id")
              .agg(F.min("offset").alias("_first")))
    return (m.join(firsts, "template_id", "left")
            .withColumn("reject_reason", F.coalesce(
                F.col("reject_reason"), F.when(F.col("offset") != F.col("_first"), F.lit("duplicate"))))
            .drop("_bad", "_known", "_first"))


TEMPLATE_COLUMNS = ["template_id", "merchant_id", "title", "summary", "limit", "has_token",
                    "background", "start", "end", "offset"]


def ingest_templates(messages: DataFrame, merchants: DataFrame) -> DataFrame:
    return (parse_templates(messages, merchants).filter(F.col("reject_reason").isNull())
            .select(*TEMPLATE_COLUMNS))


# ---------------------------------------------------------------- claims

def allocate_claims(requests: DataFrame, templates: DataFrame, tokens: DataFrame) -> DataFrame:
    """Claims in (ts, request_id) order. A claim of a known, active template
    (start <= ts < end) is the n-th active claim of its template; it is
    granted when n is within the stock (unless unlimited) and within the
    number of distinct tokens (for token templates), and then receives the
    n-th token. Refusals use no stock, so grants after a claim are
    min(active claims so far, capacity)."""
    claims = requests.filter(F.col("kind") == "claim").select("request_id", "user_id", "template_id", "ts")
    ntok = tokens.select("template_id", "token").distinct().groupBy("template_id").agg(
        F.count(F.lit(1)).alias("_ntok"))
    t = (templates.select("template_id", "limit", "has_token", "start", "end")
         .join(ntok, "template_id", "left"))
    c = spread_join(claims, t, ["template_id"], "request_id", "left")
    known = F.col("limit").isNotNull()
    active = known & (F.col("ts") >= _day_start(F.col("start"))) & (F.col("ts") < _day_start(F.col("end")))
    c = c.withColumn("_known", known).withColumn("_active", active)
    c = prefix_sum(c, ["template_id"], ["ts", "request_id"], utc_date(F.col("ts")),
                   F.when(F.col("_active"), 1).otherwise(0), "_n", inclusive=True)
    stock_cap = F.when(F.col("limit") >= 0, F.col("limit"))
    token_cap = F.when(F.col("has_token"), F.coalesce(F.col("_ntok"), F.lit(0)))
    cap = F.least(stock_cap, token_cap)   # null when neither bounds it
    c = c.withColumn("_cap", cap)
    granted = F.col("_active") & (F.col("_cap").isNull() | (F.col("_n") <= F.col("_cap")))
    reason = (F.when(~F.col("_known"), "unknown_template")
              .when(~F.col("_active"), "not_active")
              .when(granted, F.lit(None))
              .when((F.col("limit") >= 0) & (F.col("_cap") == F.col("limit")), "out_of_stock")
              .otherwise("no_token"))
    grants_after = F.when(F.col("_cap").isNull(), F.col("_n")).otherwise(F.least("_n", "_cap"))
    c = (c.withColumn("granted", F.coalesce(granted, F.lit(False)))
         .withColumn("reason", reason)
         .withColumn("remaining", F.when(F.col("limit") >= 0, F.col("limit") - grants_after)))
    # Tokens numbered in ascending order per template; split by the first
    # character so a template with very many tokens is spread over tasks.
    numbered = keyed_positions(tokens.select("template_id", "token").distinct(), ["template_id"],
                               ["token"], F.substring("token", 1, 1), "_n")
    # Claims that get no token share the number of the last active claim;
    # negative numbers keep them apart and match nothing.
    c = c.withColumn("_n", F.when(F.col("granted") & F.col("has_token"), F.col("_n"))
                     .otherwise(-1 - F.pmod(F.xxhash64("request_id"), F.lit(1 << 30))))
    c = c.join(numbered, ["template_id", "_n"], "left")
    return c.select("request_id", "user_id", "template_id", "ts", "granted", "reason", "token",
                    F.col("remaining").cast("long"))


def redeem_passes(claims: DataFrame, requests: DataFrame, with_ts: bool = False) -> DataFrame:
    """Redeem requests interleaved with grants per (user, template) in
    (ts, request_id) order; a redeem succeeds when exactly one unused pass
    exists.

    The unused count only ever steps 0 -> 1 -> 0 until two grants follow
    each other, after which it never drops below 2. So a redeem succeeds
    exactly when the event before it is a grant (whose pass it uses) and no
    grant was directly followed by another grant earlier; it is
    ``ambiguous`` after such a double grant and ``no_pass`` otherwise.
    """
    grants = (claims.filter(F.col("granted"))
              .select("request_id", "user_id", "template_id", "ts", F.lit("G").alias("_k")))
    redeems = (requests.filter(F.col("kind") == "redeem")
               .select("request_id", "user_id", "template_id", "ts", F.lit("R").alias("_k")))
    pair = ["user_id", "template_id"]
    ev = last_before(grants.unionByName(redeems), pair, ["ts", "request_id"], utc_date(F.col("ts")),
                     F.struct("_k", "request_id"), "_prev")
    doubles = (ev.filter((F.col("_k") == "G") & (F.col("_prev._k") == "G"))
               .groupBy(*pair).agg(F.min(F.struct("ts", "request_id")).alias("_dbl")))
    ev = ev.join(doubles, pair, "left")
    after_double = F.col("_dbl").isNotNull() & (F.struct("ts", "request_id") > F.col("_dbl"))
    ok = ~after_double & (F.col("_prev._k") == "G")
    out = (ev.filter(F.col("_k") == "R")
           .withColumn("ok", F.coalesce(ok, F.lit(False)))
           .withColumn("reason", F.when(F.col("ok"), F.lit(None))
                       .when(after_double, "ambiguous").otherwise("no_pass")))
    cols = ["request_id", "user_id", "template_id", "ok", "reason",
            F.when(F.col("ok"), F.col("_prev.request_id")).alias("pass_request_id"),
            F.when(F.col("ok"), utc_date(F.col("ts"))).alias("con_date")]
    return out.select(*cols, *(["ts"] if with_ts else []))


def pass_table(claims: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Granted passes with their use: one row per granted claim."""
    used = (redemptions.filter(F.col("ok"))
            .select(F.col("pass_request_id").alias("request_id"), "con_date", F.lit(True).alias("used")))
    return (claims.filter(F.col("granted"))
            .select("request_id", "user_id", "template_id", "token", utc_date(F.col("ts")).alias("assigned_date"))
            .join(used, "request_id", "left")
            .withColumn("used", F.coalesce("used", F.lit(False))))


def wallet(passes: DataFrame, templates: DataFrame, merchants: DataFrame) -> DataFrame:
    """Passes with template and merchant details; passes whose template or
    merchant is unknown are left out. Users match by equal id only."""
    t = templates.select("template_id", "title", "merchant_id")
    m = merchants.select(F.col("id").alias("merchant_id"), F.col("name").alias("merchant_name"))
    return (spread_join(passes, t.join(m, "merchant_id"), ["template_id"], "request_id")
            .select("user_id", F.col("request_id").alias("pass_request_id"), "template_id", "title",
                    "merchant_name", "token", "assigned_date", "used", "con_date"))


def available_coupons(requests: DataFrame, templates: DataFrame, claims: DataFrame,
                      as_of: str) -> DataFrame:
    """For users active on the day of ``as_of``, templates valid that day
    with stock left (grants before ``as_of``) that they have not been
    granted before ``as_of``.

    Users and templates meet on the day they are active and valid: every
    active user is offered every valid template, so the result has one row
    per such pair by definition. Users are dealt into groups, each with all
    templates, so that no task forms many more than PAIRS_PER_TASK pairs.
    """
    at = utc_instant(as_of)
    day = utc_date(at)
    users = (requests.filter(utc_date(F.col("ts")) == day)
             .select("user_id", day.alias("day")).distinct())
    before = claims.filter(F.col("granted") & (F.col("ts") < at))
    grants = before.groupBy("template_id").agg(F.count(F.lit(1)).alias("_g"))
    valid = (templates.filter((F.col("start") <= day) & (day <= F.col("end")))
             .join(grants, "template_id", "left")
             .withColumn("remaining", F.when(F.col("limit") != UNLIMITED,
                                             F.col("limit") - F.coalesce(F.col("_g"), F.lit(0))))
             .filter((F.col("limit") == UNLIMITED) | (F.col("remaining") > 0))
             .select(day.alias("day"), "template_id", "merchant_id", "title", F.col("remaining").cast("long")))
    users, valid = users.checkpoint(), valid.checkpoint()
    groups = max(1, math.ceil(users.count() * valid.count() / PAIRS_PER_TASK))
    users = users.withColumn("_group", F.pmod(F.xxhash64("user_id"), F.lit(groups))).repartition(groups, "day", "_group")
    every = valid.withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    # The number of groups is given, so Spark doesn't merge them for being small.
    pairs = users.join(every.repartition(groups, "day", "_group"), ["day", "_group"])
    claimed = before.select("user_id", "template_id").distinct()
    return pairs.join(claimed, ["user_id", "template_id"], "left_anti").select(
        "user_id", "template_id", "merchant_id", "title", "remaining")


# ---------------------------------------------------------------- feedback, merchants

def feedback_checked(requests: DataFrame) -> DataFrame:
    """Feedback requests with ``type`` normalised and ``reject_reason``
    (``bad_type`` or ``empty_comment``) for invalid ones."""
    fb = requests.filter(F.col("kind") == "feedback")
    typ = F.lower(F.trim(F.col("feedback_type")))
    reason = (F.when(typ.isNull() | ~typ.isin(*FEEDBACK_TYPES), "bad_type")
              .when(F.col("comment").isNull() | F.col("comment").rlike(r"^\s*$"), "empty_comment"))
    return fb.withColumn("type", typ).withColumn("reject_reason", reason)


def feedback_history(requests: DataFrame) -> DataFrame:
    """Valid feedback numbered newest first per user (ts, then id,
    descending); the day split keeps a very active user's rows spread."""
    valid = feedback_checked(requests).filter(F.col("reject_reason").isNull())
    split = -F.unix_date(utc_date(F.col("ts")))
    ranked = keyed_positions(valid, ["user_id"], [F.col("ts").desc(), F.col("request_id").desc()], split, "pos")
    return ranked.select("user_id", "request_id", "ts", "type", "template_id", "comment",
                         F.col("pos").cast("int"))


def validate_merchants(merchants: DataFrame) -> DataFrame:
    """First failing rule per merchant: ``duplicate_name`` (same trimmed,
    lower-cased name as a smaller id), ``missing_field``, ``bad_phone``, else
    ``ok``; with the phone masked as first 3, ``****``, rest from the 8th."""
    key = F.lower(F.trim(F.col("name")))
    firsts = merchants.groupBy(key.alias("_key")).agg(F.min("id").alias("_first"))
    def blank(c):
        return F.col(c).isNull() | F.col(c).rlike(r"^\s*$")
    code = (F.when(F.col("id") != F.col("_first"), "duplicate_name")
            .when(blank("business_license_url") | blank("phone") | blank("address"), "missing_field")
            .when(~F.col("phone").rlike(PHONE_PATTERN), "bad_phone")
            .otherwise("ok"))
    mask = F.when(F.col("phone").isNotNull(),
                  F.concat(F.substring("phone", 1, 3), F.lit("****"), F.expr("substring(phone, 8)")))
    return (merchants.withColumn("_key", key).join(firsts, "_key")
            .select("id", "name", code.alias("code"), mask.alias("phone_mask")))


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, folder: str):
    requests = read_table(spark, folder, "pass_requests")
    merchants = read_table(spark, folder, "merchants")
    templates = ingest_templates(read_table(spark, folder, "pass_templates"), merchants)
    tokens = read_table(spark, folder, "pass_tokens")
    return requests, merchants, templates, tokens


def run_ingest_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages are written with their reason; the template table
    is written once per key."""
    root = job_folder(spark, "ingest_templates", folder)
    parsed = parse_templates(read_table(spark, folder, "pass_templates"),
                             read_table(spark, folder, "merchants"))
    outcome = F.coalesce(F.col("reject_reason"), F.lit("ok"))
    parsed.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(root)
    return spark.read.parquet(root).filter(F.col("outcome") == "ok").select(*TEMPLATE_COLUMNS)


def run_allocate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the granted passes to the pass table."""
    requests, _, templates, tokens = _inputs(spark, folder)
    root = job_folder(spark, "allocate_claims", folder)
    allocate_claims(requests, templates, tokens).write.mode("overwrite").parquet(f"{root}/claims")
    claims = spark.read.parquet(f"{root}/claims")
    (claims.filter(F.col("granted"))
     .select("request_id", "user_id", "template_id", "token", utc_date(F.col("ts")).alias("assigned_date"))
     .write.mode("overwrite").parquet(f"{root}/passes"))
    return claims


def _claims(requests: DataFrame, templates: DataFrame, tokens: DataFrame) -> DataFrame:
    """Allocated claims, checkpointed: several later steps read them, and the
    allocation (with its ordered scans) then runs once."""
    return allocate_claims(requests, templates, tokens).checkpoint()


def run_redeem_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the updated pass table as a new snapshot."""
    requests, _, templates, tokens = _inputs(spark, folder)
    claims = _claims(requests, templates, tokens)
    out = redeem_passes(claims, requests).checkpoint()
    pass_table(claims, out).write.mode("overwrite").parquet(run_folder(spark, "passes"))
    return out


def run_wallet(spark: SparkSession, folder: str) -> DataFrame:
    requests, merchants, templates, tokens = _inputs(spark, folder)
    claims = _claims(requests, templates, tokens)
    return wallet(pass_table(claims, redeem_passes(claims, requests)), templates, merchants)


def run_available_coupons(spark: SparkSession, folder: str) -> DataFrame:
    requests, _, templates, tokens = _inputs(spark, folder)
    claims = _claims(requests, templates, tokens)
    return available_coupons(requests, templates, claims, "2026-11-01 00:00:00")


def run_feedback_history(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feedback is written to a quarantine with its reason."""
    requests = read_table(spark, folder, "pass_requests")
    root = job_folder(spark, "feedback_history", folder)
    (feedback_checked(requests).filter(F.col("reject_reason").isNotNull())
     .write.mode("overwrite").parquet(f"{root}/quarantine"))
    return feedback_history(requests)


def run_validate_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return validate_merchants(read_table(spark, folder, "merchants"))


def run_coupon_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    requests, _, templates, tokens = _inputs(spark, folder)
    claims = _claims(requests, templates, tokens)
    return daily_activity(claims, redeem_passes(claims, requests, with_ts=True), templates)


def daily_activity(claims: DataFrame, redemptions: DataFrame, templates: DataFrame) -> DataFrame:
    """Per (UTC day, merchant): claim requests, grants, successful
    redemptions and distinct users, over requests of known templates."""
    t = templates.select("template_id", "merchant_id")
    c = claims.select("user_id", "template_id", utc_date(F.col("ts")).alias("day"),
                      F.lit(1).alias("_claim"), F.col("granted").cast("int").alias("_grant"),
                      F.lit(0).alias("_redeem"))
    r = redemptions.select("user_id", "template_id", utc_date(F.col("ts")).alias("day"),
                           F.lit(0).alias("_claim"), F.lit(0).alias("_grant"),
                           F.col("ok").cast("int").alias("_redeem"))
    both = spread_join(c.unionByName(r), t, ["template_id"], "user_id")
    return (both.groupBy("day", "merchant_id")
            .agg(F.sum("_claim").cast("long").alias("claims"), F.sum("_grant").cast("long").alias("grants"),
                 F.sum("_redeem").cast("long").alias("redemptions"),
                 F.count_distinct("user_id").alias("users")))
