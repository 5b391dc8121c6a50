"""Numeric passenger features on common scales, learned from training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.plans.passengers import passenger_features, training
from quarry.sources.tables import read_table


def equal_frequency_cuts(column: str, parts: int) -> Column:
    """Aggregate: the distinct smallest values that at least 1/parts, 2/parts,
    ... of the rows don't exceed. Exact; keeps a count per distinct value."""
    return F.array_distinct(F.array(*[
        F.expr(f"percentile_disc({i / parts!r}) WITHIN GROUP (ORDER BY `{column}`)") for i in range(1, parts)]))


def band(value: Column, cuts: list[float]) -> Column:
    """Number of cut points not above ``value``."""
    return sum(((value >= cut).cast("int") for cut in cuts), F.lit(0))


def scaled(value: Column, mean: float | None, deviation: float | None) -> Column:
    """``value`` in standard deviations from the mean; 0 if all are equal."""
    return (value - mean) / deviation if deviation else F.lit(0.0)


def scaled_features(features: DataFrame, columns: list[str], banded: str, parts: int = 4) -> DataFrame:
    """Bands of equal frequency of one column and standard scores of others.

    Cuts, means and deviations come from rows whose outcome ``survived`` is
    known, in one aggregate, and are applied to all rows; so rows to predict
    change nothing but themselves.
    """
    learned = training(features).agg(
        equal_frequency_cuts(banded, parts).alias("cuts"),
        *[F.avg(c).alias(f"mean_{c}") for c in columns], *[F.stddev_samp(c).alias(f"dev_{c}") for c in columns]).first()
    cuts = [cut for cut in learned["cuts"] if cut is not None]
    return features.select("passenger_id", band(F.col(banded), cuts).cast("int").alias(f"{banded}_band"), *[
        scaled(F.col(c), learned[f"mean_{c}"], learned[f"dev_{c}"]).alias(f"{c}_scaled") for c in columns])


def run_passenger_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fare bands and scaled age, fare and companions of all passengers whose
    fare is known."""
    features = passenger_features(read_table(spark, folder, "passengers")).where("fare is not null")
    return scaled_features(features, ["age", "fare", "fellow"], "fare")
