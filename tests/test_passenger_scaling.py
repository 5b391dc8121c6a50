"""Scaled passenger features against pandas."""

import math
import os

import pytest

from quarry.plans.passenger_scaling import run_passenger_scaled_features, scaled_features


def test_few_and_equal_rows(spark):
    table = spark.createDataFrame([(1, 1, 2.0), (2, 0, 2.0), (3, None, 9.0), (4, None, 1.0)], "passenger_id long, survived int, fare double")
    for part in (table, table.where("passenger_id <> 2"), table.where("passenger_id > 2")):
        found = {r.passenger_id: (r.fare_band, r.fare_scaled) for r in scaled_features(part, ["fare"], "fare").collect()}
        assert found[3] == (1 if 1 in found else 0, 0.0) and found[4] == (0, 0.0)
