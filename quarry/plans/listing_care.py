"""Upkeep of listings: repair of their details, demand per tag, and prices
that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.sizing import broadcast_if_small
from quarry.plans.listings import city_key
from quarry.session import run_folder
from quarry.sources.tables import read_table


def repair_details(detail: DataFrame, house: DataFrame) -> DataFrame:
    """Details with their broken references mended.

    A station that is not on its line (station id div 100) is cleared and the
    row marked ``repaired``. Details of no listing get the
    ``removal_reason`` ``no_listing``; it is null for rows that stay.
    """
    ids = house.select(F.col("id").alias("house_id"), F.lit(True).alias("_listed")).distinct()
    line, station = F.col("subway_line_id"), F.col("subway_station_id")
    off_line = F.coalesce(F.expr("subway_station_id div 100") != line, F.lit(False))
    cleared = {c: F.when(~off_line, F.col(c)) for c in ("subway_station_id", "subway_station_name")}
    # Only the flag of a row whose station was there can be true.
    checked = detail.withColumn("repaired", off_line & station.isNotNull())
    checked = checked.select(*[cleared.get(c, F.col(c)).alias(c) for c in detail.columns if c != "repaired"], "repaired")
    return (checked.join(broadcast_if_small(ids), "house_id", "left")
            .withColumn("removal_reason", F.when(F.col("_listed").isNull(), "no_listing")).drop("_listed"))


def run_house_detail_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repaired details as a new ``snapshot`` and removed rows with
    their reason as ``removed``; the table itself is only read."""
    root = run_folder(spark, "house_detail_repair")
    detail = read_table(spark, folder, "house_detail")
    checked = repair_details(detail, read_table(spark, folder, "house"))
    checked.where("removal_reason is not null").drop("repaired").write.parquet(f"{root}/removed")
    (checked.where("removal_reason is null").select(*detail.columns, "repaired")
     .write.partitionBy("repaired").parquet(f"{root}/snapshot"))
    schema = detail.select("*", F.lit(True).alias("repaired")).schema
    return spark.read.schema(schema).parquet(f"{root}/snapshot").select(
        "id", "house_id", "subway_line_id", "subway_line_name", "subway_station_id", "subway_station_name", "repaired")


def tag_demand(house: DataFrame, events: DataFrame) -> DataFrame:
    """Listings, mean rent and finished viewings per tag. Viewings are counted
    per listing first, so that a busy listing meets its tags as one row."""
    viewings = (events.where("kind = 'finish' AND house_id is not null").select("house_id", "event_id").distinct()
                .groupBy("house_id").agg(F.count("*").alias("viewings")))
    tags = F.array_distinct(F.transform("tags", lambda t: F.lower(F.trim(t))))
    tagged = (house.join(viewings, F.col("id") == F.col("house_id"), "left")
              .select("price", "viewings", F.explode(tags).alias("tag")).where("tag <> ''"))
    return (tagged.groupBy("tag").agg(F.count("*").alias("listings"), F.avg("price").alias("mean_price"),
                                      F.coalesce(F.sum("viewings"), F.lit(0)).alias("viewings"))
            .withColumn("viewings_per_listing", F.col("viewings") / F.col("listings")))


def run_tag_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per tag over all listings."""
    return tag_demand(read_table(spark, folder, "house"), read_table(spark, folder, "house_events"))


def price_check(house: DataFrame) -> DataFrame:
    """Rent per square metre of each approved listing beside the mean of the
    others with its city and number of rooms.

    The mean comes from the group's sum less the listing's own rent. Sums are
    decimals, so that a listing's own price leaves no trace in it.
    """
    rows = (house.where("status = 1 AND price > 0 AND area > 0")
            .select(F.col("id").alias("house_id"), city_key(F.col("city_en_name")).alias("city"), "room",
                    (F.col("price") / F.col("area")).alias("rent"))
            .withColumn("exact", F.col("rent").cast("decimal(28,17)")))
    groups = rows.groupBy("city", "room").agg(F.count("*").alias("members"), F.sum("exact").alias("total"))
    others = F.col("members") - 1
    mean = F.try_divide((F.col("total") - F.col("exact")).cast("double"), others)
    return (rows.join(broadcast_if_small(groups), ["city", "room"])
            .select("house_id", "rent", others.alias("similar"), mean.alias("similar_rent"))
            .withColumn("ratio", F.col("rent") / F.col("similar_rent")))


def run_listing_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Price check of all approved listings."""
    return price_check(read_table(spark, folder, "house"))
