"""How the rental forecast improves with more training rows."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.ranking import global_positions
from quarry.plans.demand import SEED, component_model, forecast_frame, held_out, labelled, target_bins
from quarry.sources.tables import read_table

PARTS = ("casual", "registered")
# Each task of a forest returns figures of every tree node, which costs more
# than a small part of the rows does. So a fit gets few tasks, and all sizes are
# fitted side by side.
ROWS_PER_TASK = 200_000


def fit_and_score(train: DataFrame, *scored: DataFrame) -> list[float | None]:
    """Fit the forecast on ``train`` alone, target bins included, and return
    its error (RMSLE) on each of ``scored``; null without rows to fit or
    score."""
    bins = target_bins(train)

    def fit(part: str) -> PipelineModel | None:
        rows = forecast_frame(train, bins).withColumn(f"log_{part}", F.log1p(F.col(part).cast("double"))).where(f"log_{part} is not null")
        tasks = math.ceil(rows.count() / ROWS_PER_TASK)
        return component_model(part).fit(rows.coalesce(tasks)) if tasks else None

    with ThreadPoolExecutor(len(PARTS)) as pool:
        models = list(pool.map(fit, PARTS))
    if None in models:
        return [None] * len(scored)
    errors = []
    for rows in scored:
        rows = forecast_frame(rows, bins)
        for model in models:
            rows = model.transform(rows).drop("features")
        forecast = sum(F.greatest(F.lit(0.0), F.expm1(f"p_{part}")) for part in PARTS)
        errors.append(rows.agg(F.sqrt(F.avg((F.log1p(forecast) - F.log1p("count")) ** 2))).first()[0])
    return errors


def learning_curve(rentals: DataFrame, steps: int = 10, seed: int = SEED) -> DataFrame:
    """Error on the training rows and on the held-out day for growing training
    sets.

    Training rows are put in one random order, drawn from a hash of their key
    and ``seed``; each set is the first part of it. So every set has its exact
    size and contains the smaller ones.
    """
    rows = labelled(rentals)
    key = ["datetime", "station_id"]
    drawn = rows.where(~held_out(rows)).withColumn("draw", F.xxhash64(*key, F.lit(seed)))
    train = global_positions(drawn, ["draw", *key], "place").drop("draw").persist()
    test = rows.where(held_out(rows)).persist()
    total = train.count()

    def step(i: int) -> tuple:
        size = total * i // steps
        part = train.where(F.col("place") <= size).drop("place")
        return (100 * i // steps, size, *fit_and_score(part, part, test))

    with ThreadPoolExecutor(steps) as pool:
        found = list(pool.map(step, range(1, steps + 1)))
    train.unpersist()
    test.unpersist()
    return rentals.sparkSession.createDataFrame(found, "pct int, rows long, train_error double, test_error double")


def run_demand_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error for 10 to 100 % of the training rows."""
    return learning_curve(read_table(spark, folder, "rental_hours"))
