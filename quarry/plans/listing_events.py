"""Listing operations replayed as set operations: status changes, search
index messages, viewing requests and the merged listing snapshot.

Each rule is applied per listing (or listing-user pair) in (ts, event_id)
order, but never by looping over a group: the state before an event is
derived from aggregates (first final change, first subscribe of a segment)
and from ordered scans that stay balanced when one listing receives a large
share of all events (``quarry.operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.timefmt import utc_date
from quarry.operators.scan import last_before, prefix_sum
from quarry.operators.skew import spread_join
from quarry.plans.listings import listing_documents
from quarry.session import job_folder, run_folder
from quarry.sources.tables import read_table

FINAL_STATUSES = (2, 3)   # rented, deleted
APPROVED = 1
VIEW_KINDS = ["subscribe", "book", "cancel", "finish"]
INDEX_KINDS = ["index", "remove"]
MAX_RETRY = 3


def _order() -> list[str]:
    return ["ts", "event_id"]


def apply_status_changes(house: DataFrame, events: DataFrame) -> DataFrame:
    """Validate status events per listing in (ts, event_id) order, starting
    from the listing's status. Rejections: ``unknown_house``, ``bad_status``
    (null or outside 0-3), ``final`` (current status rented or deleted),
    ``no_change``. An accepted change to approved emits ``index``, any other
    accepted change ``remove``.

    While the listing is not final its current status is the target of the
    last valid change before the event (accepted or equal to it), and the
    first valid change to a final status is always accepted; so each event
    needs only that last target and the first final change of its listing.
    """
    ev = (events.filter(F.col("kind") == "status").dropDuplicates(["event_id"])
          .select("event_id", "house_id", "ts", F.col("status").alias("to_status")))
    init = house.select(F.col("id").alias("house_id"), F.col("status").alias("_init"),
                        F.lit(True).alias("_known"))
    finals = (ev.filter(F.col("to_status").isin(*FINAL_STATUSES))
              .groupBy("house_id").agg(F.min(F.struct("ts", "event_id", "to_status")).alias("_ff")))
    ev = spread_join(ev, init.join(finals, "house_id", "left"), ["house_id"], "event_id", "left")
    valid = F.col("_known").isNotNull() & F.col("to_status").between(0, 3)
    ev = ev.withColumn("_valid", valid)
    ev = last_before(ev, ["house_id"], _order(), utc_date(F.col("ts")),
                     F.when(F.col("_valid"), F.col("to_status")), "_prev_to")
    after_final = F.col("_ff").isNotNull() & (F.struct("ts", "event_id") > F.struct("_ff.ts", "_ff.event_id"))
    init_final = F.col("_init").isin(*FINAL_STATUSES)
    current = (F.when(init_final, F.col("_init"))
               .when(after_final, F.col("_ff.to_status"))
               .otherwise(F.coalesce("_prev_to", "_init")))
    reason = (F.when(F.col("_known").isNull(), "unknown_house")
              .when(~F.col("to_status").between(0, 3) | F.col("to_status").isNull(), "bad_status")
              .when(current.isin(*FINAL_STATUSES), "final")
              .when(F.col("to_status") == current, "no_change"))
    out = (ev.withColumn("from_status", F.when(F.col("_known").isNotNull(), current))
           .withColumn("reason", reason)
           .withColumn("accepted", F.col("reason").isNull())
           .withColumn("index_op", F.when(F.col("accepted"),
                                          F.when(F.col("to_status") == APPROVED, "index").otherwise("remove"))))
    return out.select("event_id", "house_id", "ts", F.col("from_status").cast("int"),
                      F.col("to_status").cast("int"), "accepted", "reason", "index_op")


def index_messages(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Index messages with ``reject_reason``: ``unknown_kind``,
    ``missing_house``, ``too_many_retries`` or ``no_document`` (an index
    message for a listing without a search document)."""
    msgs = (events.filter(F.col("kind").isin("index", "remove", "reindex"))
            .dropDuplicates(["event_id"]).select("event_id", "house_id", "kind", "retry", "ts"))
    has_doc = docs.select("house_id", F.lit(True).alias("_doc"))
    msgs = spread_join(msgs, has_doc, ["house_id"], "event_id", "left")
    reason = (F.when(~F.col("kind").isin(*INDEX_KINDS), "unknown_kind")
              .when(F.col("house_id").isNull(), "missing_house")
              .when(F.coalesce(F.col("retry"), F.lit(0)) > MAX_RETRY, "too_many_retries")
              .when((F.col("kind") == "index") & F.col("_doc").isNull(), "no_document"))
    return msgs.withColumn("reject_reason", reason).drop("_doc")


def sync_search_index(events: DataFrame, docs: DataFrame) -> DataFrame:
    """The index after applying valid messages per listing in order: a
    listing is in it when its last valid message is ``index``."""
    valid = index_messages(events, docs).filter(F.col("reject_reason").isNull())
    last = (valid.groupBy("house_id")
            .agg(F.max_by(F.struct("kind", "event_id", "ts"), F.struct("ts", "event_id")).alias("_last")))
    inside = last.filter(F.col("_last.kind") == "index")
    return (inside.join(docs.select("house_id", "title", "city", "price"), "house_id")
            .select("house_id", F.col("_last.event_id").alias("last_event_id"),
                    F.col("_last.ts").alias("indexed_at"), "title", "city", "price"))


def viewing_segments(house: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (listing, user, segment) the record state at the segment's end,
    plus each pair's last segment number.

    Cancels cut a pair's events into segments. Within a segment the record
    exists from its first subscribe; after that the first book applies if
    it precedes the first finish, and every finish applies (status 3, one
    view).
    """
    ev = (events.filter(F.col("kind").isin(*VIEW_KINDS) & F.col("user_id").isNotNull()
                        & F.col("house_id").isNotNull())
          .dropDuplicates(["event_id"]).select("event_id", "house_id", "user_id", "kind", "ts", "order_time"))
    ev = spread_join(ev, house.select(F.col("id").alias("house_id")).distinct(), ["house_id"], "user_id")
    pair = ["house_id", "user_id"]
    ev = prefix_sum(ev, pair, _order(), utc_date(F.col("ts")),
                    F.when(F.col("kind") == "cancel", 1).otherwise(0), "seg")
    pos = F.struct("ts", "event_id")
    body = ev.filter(F.col("kind") != "cancel")
    starts = (body.filter(F.col("kind") == "subscribe").groupBy(*pair, "seg")
              .agg(F.min(pos).alias("_s0")))
    live = body.join(starts, [*pair, "seg"]).filter(pos >= F.col("_s0"))
    segs = (live.groupBy(*pair, "seg")
            .agg(F.first("_s0").alias("_s0"),
                 F.min(F.when(F.col("kind") == "finish", pos)).alias("_f1"),
                 F.min(F.when(F.col("kind") == "book", F.struct("ts", "event_id", "order_time"))).alias("_b1"),
                 F.max(F.when(F.col("kind") == "finish", F.col("ts"))).alias("_flast"),
                 F.count_if(F.col("kind") == "finish").alias("_views")))
    book_ok = F.col("_b1").isNotNull() & (F.col("_f1").isNull()
                                          | (F.struct("_b1.ts", "_b1.event_id") < F.col("_f1")))
    segs = (segs.withColumn("_book_ok", book_ok)
            .withColumn("status", F.when(F.col("_f1").isNotNull(), 3).when(F.col("_book_ok"), 2).otherwise(1))
            .withColumn("order_time", F.when(F.col("_book_ok"), F.col("_b1.order_time")))
            .withColumn("last_update", F.greatest(F.col("_s0.ts"), F.when(F.col("_book_ok"), F.col("_b1.ts")),
                                                  F.col("_flast"))))
    # A trailing cancel opens an empty last segment: count it.
    last_seg = ev.groupBy(*pair).agg(
        F.max(F.col("seg") + F.when(F.col("kind") == "cancel", 1).otherwise(0)).alias("seg"))
    return segs, last_seg


def viewing_views(segs: DataFrame) -> DataFrame:
    """Views added per listing by applied finishes, over all segments."""
    return segs.groupBy("house_id").agg(F.sum("_views").cast("long").alias("views_added"))


def viewing_states(house: DataFrame, events: DataFrame) -> DataFrame:
    """Final viewing record of each (listing, user) pair (the last segment's,
    when it holds a subscribe) with the listing's total added views."""
    segs, last_seg = viewing_segments(house, events)
    final = segs.join(last_seg, ["house_id", "user_id", "seg"])
    return (spread_join(final, viewing_views(segs), ["house_id"], "user_id")
            .select("house_id", "user_id", F.col("status").cast("int"), "order_time", "last_update",
                    "views_added"))


def house_snapshot(house: DataFrame, changes: DataFrame, views: DataFrame) -> DataFrame:
    """Listings with the last accepted status change and added views merged
    in; ``views`` holds (house_id, views_added) per pair or per listing."""
    last = (changes.filter(F.col("accepted")).groupBy("house_id")
            .agg(F.max_by(F.struct("to_status", "ts"), F.struct("ts", "event_id")).alias("_c")))
    added = views.groupBy("house_id").agg(F.sum("views_added").alias("_added"))
    return (house.join(last, house["id"] == last["house_id"], "left").drop("house_id")
            .join(added, house["id"] == added["house_id"], "left")
            .select("id",
                    F.coalesce(F.col("_c.to_status"), F.col("status")).cast("int").alias("status"),
                    (F.col("watch_times") + F.coalesce(F.col("_added"), F.lit(0))).cast("int").alias("watch_times"),
                    F.greatest(F.col("last_update_time"), F.col("_c.ts")).alias("last_update_time"),
                    "title", "price"))


# ---------------------------------------------------------------- jobs

def run_apply_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return apply_status_changes(read_table(spark, folder, "house"), read_table(spark, folder, "house_events"))


def run_sync_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages are written with their reason; the resulting
    index is written as a new table (upserts and deletes applied)."""
    root = job_folder(spark, "sync_search_index", folder)
    house, detail = read_table(spark, folder, "house"), read_table(spark, folder, "house_detail")
    events = read_table(spark, folder, "house_events")
    docs = listing_documents(house, detail)
    (index_messages(events, docs).filter(F.col("reject_reason").isNotNull())
     .write.mode("overwrite").parquet(f"{root}/rejected"))
    sync_search_index(events, docs).write.mode("overwrite").parquet(f"{root}/index")
    return spark.read.parquet(f"{root}/index")


def run_viewing_states(spark: SparkSession, folder: str) -> DataFrame:
    return viewing_states(read_table(spark, folder, "house"), read_table(spark, folder, "house_events"))


def run_house_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the merged listings as a new snapshot folder (never over the
    table being read) and returns it."""
    house, events = read_table(spark, folder, "house"), read_table(spark, folder, "house_events")
    changes = apply_status_changes(house, events).checkpoint()
    views = viewing_views(viewing_segments(house, events)[0]).checkpoint()
    out = run_folder(spark, "house_snapshot")
    house_snapshot(house, changes, views).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
