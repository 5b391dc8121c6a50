"""Merchant records that may stand for the same business, and their merger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.components import connected_groups
from quarry.operators.linkage import member_pairs, one_edit_pairs, plain_text
from quarry.operators.sizing import broadcast_if_small
from quarry.plans.coupons import ingest_templates
from quarry.session import run_folder
from quarry.sources.tables import read_table

# Compared fields and what their agreement is called.
LINK_FIELDS = {"name": "name_agrees", "phone": "phone_agrees", "address": "address_agrees",
               "business_license_url": "license_agrees"}


def merchant_links(merchants: DataFrame) -> DataFrame:
    """Pairs of merchants with at least one field in common, scored by how
    many. Names also agree if they differ by one character. Case and white
    space don't matter; missing values agree with nothing."""
    values = merchants.select("id", F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), plain_text(F.col(field)).alias("group")) for field in LINK_FIELDS])).alias("v"))
    values = values.select("id", "v.*").where(F.col("group").isNotNull())
    shared = (values.groupBy("field", "group").count().where("count > 1")
              .select(F.col("field").alias("field_1"), F.col("group").alias("group_1"),
                      F.col("field").alias("field_2"), F.col("group").alias("group_2")))
    names = one_edit_pairs(values.where("field = 'name'"))
    alike = names.select(F.lit("name").alias("field_1"), "group_1", F.lit("name").alias("field_2"), "group_2")
    pairs = member_pairs(values, shared.union(alike), ["field", "group"])
    agree = {name: F.bool_or(F.col("field") == field) for field, name in LINK_FIELDS.items()}
    found = pairs.groupBy("id_1", "id_2").agg(*[agrees.alias(name) for name, agrees in agree.items()])
    return found.withColumn("score", sum(F.col(name).cast("int") for name in agree))


def run_merchant_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between all merchants; the number of pairs per score is written
    beside them as ``scores``."""
    root = run_folder(spark, "merchant_links")
    merchant_links(read_table(spark, folder, "merchants")).write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    links.groupBy("score").agg(F.count("*").alias("pairs")).write.parquet(f"{root}/scores")
    return links


def merge_businesses(merchants: DataFrame, fields: tuple[str, ...] = ("name", "business_license_url")) -> DataFrame:
    """(id, business_id): merchants that share one of ``fields``, also over
    others, are one business and keep the smallest id."""
    values = merchants.select("id", F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), plain_text(F.col(field)).alias("value")) for field in fields])).alias("v"))
    values = values.select("id", "v.*").where("value is not null")
    # One link per merchant and field, to the first with the same value.
    first = values.groupBy("field", "value").agg(F.min("id").alias("b"))
    groups = connected_groups(values.join(first, ["field", "value"]).select(F.col("id").alias("a"), "b"))
    return (merchants.select("id").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("root", "id").alias("business_id")))


def run_merchant_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with their records and coupon templates. The templates, each
    with the merchant that remains, are written as a new table
    ``templates``."""
    root = run_folder(spark, "merchant_merge")
    merchants = read_table(spark, folder, "merchants")
    merge_businesses(merchants).write.parquet(f"{root}/businesses")
    businesses = spark.read.parquet(f"{root}/businesses")
    templates = ingest_templates(read_table(spark, folder, "pass_templates"), merchants)
    moved = templates.join(broadcast_if_small(businesses), F.col("merchant_id") == F.col("id")).withColumn("merchant_id", F.col("business_id"))
    moved.select(templates.columns).write.parquet(f"{root}/templates")
    owned = spark.read.parquet(f"{root}/templates").groupBy(F.col("merchant_id").alias("business_id")).agg(F.count("*").alias("templates"))
    sizes = businesses.groupBy("business_id").agg(F.count("*").alias("records")).join(owned, "business_id", "left")
    return businesses.join(sizes, "business_id").select("id", "business_id", "records", F.coalesce("templates", F.lit(0)).alias("templates"))
