"""The market of rental listings: how many are on it every day, and which
ones the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.functions.timefmt import utc_date
from quarry.operators.linkage import member_pairs
from quarry.operators.ranking import top_k_per_group
from quarry.plans.listing_events import APPROVED, apply_status_changes
from quarry.plans.listings import city_key
from quarry.sources.tables import read_table

FIRST_DAY, LAST_DAY = "2026-10-01", "2026-11-30"


def listings_on_market(house: DataFrame, changes: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Listings on the market per city at the end of every day, and those that
    came and went on it. ``house`` shows each listing before its first change;
    ``changes`` are the outcome of :func:`apply_status_changes`. Changes are
    counted per listing and day before they meet the listing's city."""
    moves = (changes.where("accepted").select("house_id", F.greatest(utc_date(F.col("ts")), F.date_sub(F.lit(first).cast("date"), 1)).alias("day"),
                                              (F.col("to_status") == APPROVED).alias("came"), (F.col("from_status") == APPROVED).alias("went"))
             .where(F.col("day") <= last).groupBy("house_id", "day")
             .agg(F.count_if("came").alias("opened"), F.count_if("went").alias("closed")))
    cities = house.select(F.col("id").alias("house_id"), city_key(F.col("city_en_name")).alias("city"), "status")
    stock = cities.groupBy("city").agg(F.count_if(F.col("status") == APPROVED).alias("stock"))
    moved = moves.join(cities, "house_id").groupBy("city", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    # The day before the first one gathers all earlier changes.
    days = F.sequence(F.date_sub(F.lit(first).cast("date"), 1), F.lit(last).cast("date"))
    grid = stock.withColumn("day", F.explode(days)).join(moved, ["city", "day"], "left").fillna(0, ["opened", "closed"])
    so_far = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.withColumn("on_market", F.col("stock") + F.sum(F.col("opened") - F.col("closed")).over(so_far))
            .where(F.col("day") >= first).select("city", "day", "opened", "closed", "on_market"))


def run_listings_on_market(spark: SparkSession, folder: str) -> DataFrame:
    """Daily market of every city in October and November."""
    house = read_table(spark, folder, "house")
    return listings_on_market(house, apply_status_changes(house, read_table(spark, folder, "house_events")))


def listing_suggestions(house: DataFrame, events: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` available listings for each one, liked by the same users.

    Similar are listings whose users overlap: common users divided by users of
    either. A user's listings are paired block by block, so that one who likes
    very many is spread over tasks, and pairs are counted before they shuffle.
    """
    listed = house.select(F.col("id"), (F.col("status") == APPROVED).alias("available"))
    likes = (events.where("kind = 'subscribe' AND user_id is not null").select("user_id", F.col("house_id").alias("id")).distinct()
             .join(listed.select("id"), "id", "left_semi")).checkpoint()
    users = likes.groupBy("user_id").count().where("count > 1").select(F.col("user_id").alias("user_id_1"), F.col("user_id").alias("user_id_2"))
    common = member_pairs(likes, users, ["user_id"]).groupBy("id_1", "id_2").agg(F.count("*").alias("common"))
    both = common.select(F.inline(F.array(F.struct(F.col("id_1").alias("house_id"), F.col("id_2").alias("suggested_id"), "common"),
                                          F.struct(F.col("id_2").alias("house_id"), F.col("id_1").alias("suggested_id"), "common"))))
    fans = likes.groupBy("id").agg(F.count("*").alias("fans"))
    scored = (both.join(listed.where("available").select(F.col("id").alias("suggested_id")), "suggested_id")
              .join(fans.toDF("house_id", "own"), "house_id").join(fans.toDF("suggested_id", "other"), "suggested_id")
              .withColumn("similarity", F.col("common") / (F.col("own") + F.col("other") - F.col("common"))))
    return top_k_per_group(scored, ["house_id"], [F.desc("similarity"), "suggested_id"], n).select(
        "house_id", "rank", "suggested_id", "common", "similarity")


def run_listing_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Five suggestions for every listing."""
    return listing_suggestions(read_table(spark, folder, "house"), read_table(spark, folder, "house_events"))
