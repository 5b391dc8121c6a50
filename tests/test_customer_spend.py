"""Daily spend against plain sums, also with purchases split over files and
runs."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.streaming.customer_spend import run_customer_daily_spend


def totals(spark, folder):
    placed = {o.o_orderkey: (o.o_custkey, o.o_orderdate.date()) for o in spark.read.parquet(f"{folder}/orders.parquet").collect()
              if None not in (o.o_orderkey, o.o_custkey, o.o_orderdate)}
    out = defaultdict(list)
    for row in spark.read.parquet(f"{folder}/lineitem.parquet").select("l_orderkey", "l_extendedprice").collect():
        if row.l_orderkey in placed:
            out[placed[row.l_orderkey]].append(row.l_extendedprice)
    return {key: (len(v), pytest.approx(sum(p for p in v if p is not None)) if any(p is not None for p in v) else None)
            for key, v in out.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sums(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    for _ in range(2):
        assert {(r.custkey, r.day): (r.purchases, r.spend) for r in run_customer_daily_spend(spark, folder).collect()} == totals(spark, folder)


def test_several_runs(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/orders.parquet").write.parquet(str(tmp_path / "orders.parquet"))
    rows = spark.read.parquet(f"{sf0001}/lineitem.parquet").withColumn("part", F.pmod(F.hash("l_partkey"), F.lit(3)))
    for part in range(3):
        rows.where(F.col("part") == part).drop("part").write.mode("append").parquet(str(tmp_path / "lineitem.parquet"))
        found = run_customer_daily_spend(spark, str(tmp_path)).collect()
    assert {(r.custkey, r.day): (r.purchases, r.spend) for r in found} == totals(spark, sf0001)
