"""Sizes, nesting and gain of the learning curve."""

import math
import os

from quarry.plans import demand_curve
from quarry.plans.demand import held_out, labelled
from quarry.plans.demand_curve import learning_curve


def test_sets_grow_and_the_forecast_gains(spark, monkeypatch):
    rentals = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "rental_hours.parquet"))
    sets, fit = [], demand_curve.fit_and_score

    def watched(train, *scored):
        sets.append({tuple(r) for r in train.select("datetime", "station_id").collect()})
        return fit(train, *scored)

    monkeypatch.setattr(demand_curve, "fit_and_score", watched)
    curve = learning_curve(rentals, steps=4).collect()
    known = labelled(rentals).withColumn("held", held_out(rentals)).select("count", "held").collect()
    train, test = ([r[0] for r in known if r.held == side] for side in (False, True))
    assert [(r.pct, r.rows) for r in curve] == [(25 * i, len(train) * i // 4) for i in range(1, 5)]
    sets.sort(key=len)
    assert all(a < b for a, b in zip(sets, sets[1:])) and len(sets[-1]) == len(train)
    mean = sum(train) / len(train)
    baseline = math.sqrt(sum((math.log1p(mean) - math.log1p(y)) ** 2 for y in test) / len(test))
    assert curve[-1].test_error < baseline


def test_nothing_to_fit_or_to_measure(spark):
    schema = "datetime timestamp, station_id long, season int, holiday int, workingday int, weather int, temp double, atemp double, " \
             "humidity int, windspeed double, casual long, registered long, count long"
    empty = learning_curve(spark.createDataFrame([], schema), steps=2).collect()
    assert [tuple(r) for r in empty] == [(50, 0, None, None), (100, 0, None, None)]


def test_a_small_set_is_fitted_in_one_task(spark, monkeypatch):
    rentals = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "rental_hours.parquet")).repartition(6)
    parts, model = [], demand_curve.component_model

    class Watched:
        def __init__(self, part):
            self.model = model(part)

        def fit(self, rows):
            parts.append(rows.rdd.getNumPartitions())
            return self.model.fit(rows)

    monkeypatch.setattr(demand_curve, "component_model", Watched)
    train = labelled(rentals)
    assert demand_curve.fit_and_score(train, train)[0] is not None
    assert parts == [1, 1]
