"""What customers spend per day, from a stream of purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import job_folder
from quarry.sources.tables import read_table, stream_table_any
from quarry.streaming.counters import delta_writer, read_deltas, run_until_caught_up


def per_order(purchases: DataFrame) -> DataFrame:
    """Purchases and their cost per order; null if all costs are."""
    return purchases.groupBy("l_orderkey").agg(F.count("*").alias("purchases"), F.sum("l_extendedprice").alias("spend"))


def customer_daily_spend(sums: DataFrame, orders: DataFrame) -> DataFrame:
    """Purchases and spend per customer and day of order, from sums per order.
    Orders without a customer or date are left out."""
    placed = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("custkey"),
                           F.col("o_orderdate").cast("date").alias("day")).dropna()
    return (sums.groupBy("l_orderkey").agg(F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend"))
            .join(placed, "l_orderkey").groupBy("custkey", "day")
            .agg(F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend")))


def run_customer_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Take in new purchases and return all totals. Orders are joined when
    totals are read, so a purchase may arrive before its order."""
    root = job_folder(spark, "customer_daily_spend", folder)
    run_until_caught_up(stream_table_any(spark, folder, "lineitem"), delta_writer(f"{root}/deltas", per_order), f"{root}/checkpoint")
    return customer_daily_spend(read_deltas(spark, f"{root}/deltas"), read_table(spark, folder, "orders"))
