"""Hourly bike rentals: calendar features, target bins, baselines, model
forecasts, correlations, a Poisson GLM and bootstrap errors.

Statistics reach the driver only as small summaries (a d x d correlation
matrix, model coefficients); all row-level work runs in Spark.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.functions.timefmt import utc_date
from quarry.session import run_folder
from quarry.sources.tables import read_table

HELD_OUT_DAY = 19
WEATHER = ["temp", "atemp", "humidity", "windspeed"]
BINS = 7
SEED = 42


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("count").isNotNull())


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(ts), 86400) / 3600).cast("int")


def calendar_features(df: DataFrame) -> DataFrame:
    """Calendar fields of ``datetime`` on the UTC clock; weekday counts
    Monday as 0."""
    d = utc_date(F.col("datetime"))
    return df.select(
        "*",
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        utc_hour(F.col("datetime")).alias("hour"), F.weekday(d).alias("weekday"),
        (F.weekday(d) == 6).alias("is_sunday"), F.date_format(d, "yyyyMM").alias("year_month"),
        F.floor(F.unix_seconds("datetime") / 3600).cast("long").alias("hours_since_epoch"))


def target_bins(train: DataFrame, bins: int = BINS) -> DataFrame:
    """Mean count per (workingday, UTC hour) cut into ``bins`` equal-frequency
    bins by rank. The key table has at most 48 rows, so one ordered window
    over it is cheap."""
    keys = (train.groupBy("workingday", utc_hour(F.col("datetime")).alias("hour"))
            .agg(F.avg("count").alias("mean_count")))
    w = Window.orderBy("mean_count", "workingday", "hour")
    m = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return (keys.withColumn("_r", F.row_number().over(w)).withColumn("_m", m)
            .withColumn("bin", F.floor(bins * (F.col("_r") - 1) / F.col("_m")).cast("int"))
            .select("workingday", "hour", "mean_count", "bin"))


def held_out(df: DataFrame) -> Column:
    return F.dayofmonth(utc_date(F.col("datetime"))) == HELD_OUT_DAY


def baseline_metrics(rentals: DataFrame) -> DataFrame:
    """Per-hour mean baseline scored on the held-out day: n, mse, rmse, mae,
    r2 (around the held-out mean) and rmsle."""
    lab = labelled(rentals).withColumn("hour", utc_hour(F.col("datetime")))
    train, test = lab.filter(~held_out(lab)), lab.filter(held_out(lab))
    means = train.groupBy("workingday", "hour").agg(F.avg("count").alias("p"))
    scored = test.join(means, ["workingday", "hour"]).select(F.col("count").cast("double").alias("y"), "p")
    return regression_metrics(scored, "y", "p")


def regression_metrics(scored: DataFrame, y: str, p: str) -> DataFrame:
    err = F.col(p) - F.col(y)
    ybar = scored.select(F.avg(y)).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        (1 - F.try_divide(F.sum(err * err), F.sum((F.col(y) - F.lit(ybar)) ** 2))).alias("r2"),
        F.sqrt(F.avg((F.log1p(F.col(p)) - F.log1p(F.col(y))) ** 2)).alias("rmsle"))


def correlations(rentals: DataFrame, target: str = "count",
                 features: tuple[str, ...] = ("temp", "atemp", "humidity", "windspeed", "casual",
                                              "registered")) -> DataFrame:
    """Pearson correlation of each feature with the target in one pass,
    ranked by absolute value (ties by name)."""
    wide = labelled(rentals).agg(*[F.corr(F.col(f).cast("double"), F.col(target).cast("double")).alias(f)
                                   for f in features])
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("corr"))
                                          for f in features])))
    w = Window.orderBy(F.abs("corr").desc(), "feature")
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def collinearity(rentals: DataFrame, features: list[str] = WEATHER) -> DataFrame:
    """Variance inflation factors: the diagonal of the inverse correlation
    matrix, from one pass computing every pairwise correlation."""
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    row = rentals.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}")
                        for a, b in pairs]).first()
    k = len(features)
    r = np.eye(k)
    for a, b in pairs:
        i, j = features.index(a), features.index(b)
        r[i, j] = r[j, i] = row[f"{a}__{b}"]
    vif = np.diag(np.linalg.inv(r))
    spark = rentals.sparkSession
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, vif)], "feature string, vif double")


def poisson_glm(rentals: DataFrame, features: list[str]) -> DataFrame:
    """Maximum-likelihood Poisson regression with log link and intercept;
    coefficient table with standard errors from the inverse Fisher
    information, z values and two-sided p values."""
    data = VectorAssembler(inputCols=features, outputCol="features").transform(
        labelled(rentals).select(*[F.col(f).cast("double") for f in features],
                                 F.col("count").cast("double").alias("label")))
    glm = GeneralizedLinearRegression(family="poisson", link="log", fitIntercept=True, regParam=0.0,
                                      maxIter=100, tol=1e-10)
    model = glm.fit(data)
    s = model.summary
    coefs = [model.intercept, *model.coefficients.toArray().tolist()]
    ses = s.coefficientStandardErrors
    ses = [ses[-1], *ses[:-1]]            # the summary lists the intercept last
    pv = s.pValues
    pv = [pv[-1], *pv[:-1]]
    names = ["(Intercept)", *features]
    rows = [(n, float(c), float(e), float(c / e), float(p)) for n, c, e, p in zip(names, coefs, ses, pv)]
    return rentals.sparkSession.createDataFrame(
        rows, "term string, coefficient double, std_error double, z double, p_value double")


def bootstrap_means(df: DataFrame, key: str, value: str, replicates: int = 200, seed: int = SEED) -> DataFrame:
    """Bootstrap standard error of the mean per key, by the Poisson
    bootstrap: each row enters replicate r with a Poisson(1) weight drawn
    from a hash of (row, r, seed), so resamples are reproducible whatever
    the partitioning. Weights are expanded map-side and summed per
    (key, replicate) before the shuffle, so only keys x replicates rows
    move. The spread of the replicate means estimates the standard error
    of resampling n rows with replacement."""
    rid = F.xxhash64(*[F.col(c) for c in df.columns])
    reps = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("_rep")
    d = df.select(key, F.col(value).cast("double").alias("_v"), rid.alias("_rid"), reps)
    u = (F.abs(F.xxhash64("_rid", "_rep", F.lit(seed))) % (1 << 30)) / float(1 << 30)
    # Inverse CDF of Poisson(1), truncated at 8 (tail mass below 1e-5).
    cdf = np.cumsum([math.exp(-1.0) / math.factorial(i) for i in range(9)])
    weight = None
    for k, c in enumerate(cdf):
        weight = F.when(u < float(c), k) if weight is None else weight.when(u < float(c), k)
    d = d.withColumn("_w", weight.otherwise(len(cdf)))
    # A replicate that drew none of a key's rows has no mean and is skipped.
    per_rep = (d.groupBy(key, "_rep").agg(F.try_divide(F.sum(F.col("_w") * F.col("_v")), F.sum("_w")).alias("_m")))
    exact = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias("mean"))
    spread = per_rep.groupBy(key).agg(F.stddev_samp("_m").alias("se"))
    return exact.join(spread, key).select(key, "n", "mean", "se")


PATH_FEATURES = ["temp", "atemp", "humidity", "windspeed", "workingday", "holiday"]
PATH_ALPHAS = [0.0, 0.01, 0.1, 1.0, 10.0]


def coefficient_path(train: DataFrame, features: list[str], target: str, alphas: list[float]) -> DataFrame:
    """Linear models of ``target`` fitted with ridge and with lasso
    penalties for each alpha (alpha 0 is ordinary least squares); one row
    per (penalty, alpha, term). Each fit is a distributed MLlib job; only the
    coefficients come back."""
    data = VectorAssembler(inputCols=features, outputCol="features").transform(
        train.select(*[F.col(f).cast("double") for f in features], F.col(target).cast("double").alias("label"))
    ).cache()
    rows = []
    for penalty, mix in (("ridge", 0.0), ("lasso", 1.0)):
        for alpha in alphas:
            model = LinearRegression(regParam=alpha, elasticNetParam=mix, maxIter=200, tol=1e-9,
                                     solver="normal" if mix == 0.0 else "auto").fit(data)
            rows.append((penalty, alpha, "(Intercept)", float(model.intercept)))
            rows += [(penalty, alpha, f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    data.unpersist()
    return train.sparkSession.createDataFrame(rows, "penalty string, alpha double, term string, coefficient double")


# ---------------------------------------------------------------- forecast

def forecast_frame(rentals: DataFrame, bins: DataFrame) -> DataFrame:
    cal = calendar_features(rentals)
    return cal.join(bins.select("workingday", "hour", F.col("bin").alias("target_bin")), ["workingday", "hour"], "left")


FORECAST_FEATURES = ["year", "month", "hour", "weekday", "season", "holiday", "workingday", "weather",
                     "temp", "atemp", "humidity", "windspeed", "station_id", "target_bin"]


def component_model(target: str) -> Pipeline:
    asm = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol=f"log_{target}",
                                   predictionCol=f"p_{target}", numTrees=60, maxDepth=10, seed=SEED)
    return Pipeline(stages=[asm, forest])


def run_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Casual and registered riders each get a random-forest model of
    log(1 + y); the forecast adds both back-transformed predictions clipped
    at 0. Bins and models are fitted on training rows (labelled, not day
    19); the held-out RMSLE is written next to the training-mean baseline,
    and both models are saved."""
    root = run_folder(spark, "demand_forecast")
    rentals = read_table(spark, folder, "rental_hours")
    lab = labelled(rentals)
    train = lab.filter(~held_out(lab))
    bins = target_bins(train)
    frame = forecast_frame(rentals, bins)
    for t in ("casual", "registered"):
        frame = frame.withColumn(f"log_{t}", F.log1p(F.col(t).cast("double")))
    frame = frame.cache()
    fit_rows = frame.filter(F.col("count").isNotNull() & ~held_out(frame))
    def fit(target: str) -> None:
        rows = fit_rows.filter(F.col(f"log_{target}").isNotNull())
        component_model(target).fit(rows).write().overwrite().save(f"{root}/model_{target}")

    # The two component models are independent jobs; fit them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(fit, ("casual", "registered")))
    scored = frame
    for t in ("casual", "registered"):
        scored = PipelineModel.load(f"{root}/model_{t}").transform(scored.drop("features"))
    forecast = (F.greatest(F.lit(0.0), F.expm1("p_casual")) + F.greatest(F.lit(0.0), F.expm1("p_registered")))
    scored = scored.withColumn("forecast", forecast)
    check = scored.filter(F.col("count").isNotNull() & held_out(scored))
    mean = fit_rows.select(F.avg("count")).scalar()
    (check.agg(F.sqrt(F.avg((F.log1p("forecast") - F.log1p("count")) ** 2)).alias("rmsle"),
               F.sqrt(F.avg((F.log1p(mean) - F.log1p("count")) ** 2)).alias("mean_baseline_rmsle"))
     .write.mode("overwrite").parquet(f"{root}/metrics"))
    out = scored.filter(F.col("count").isNull()).select("datetime", "station_id", "forecast")
    return out


# ---------------------------------------------------------------- jobs

def run_demand_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_features(read_table(spark, folder, "rental_hours")).select(
        "datetime", "station_id", "year", "month", "day", "hour", "weekday", "is_sunday", "year_month",
        "hours_since_epoch")


def run_demand_target_bins(spark: SparkSession, folder: str) -> DataFrame:
    return target_bins(labelled(read_table(spark, folder, "rental_hours")))


def run_demand_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_metrics(read_table(spark, folder, "rental_hours"))


def run_demand_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return correlations(read_table(spark, folder, "rental_hours"))


def run_demand_collinearity(spark: SparkSession, folder: str) -> DataFrame:
    return collinearity(read_table(spark, folder, "rental_hours"))


def run_demand_glm(spark: SparkSession, folder: str) -> DataFrame:
    return poisson_glm(read_table(spark, folder, "rental_hours"),
                       ["temp", "humidity", "windspeed", "workingday", "weather"])


def run_demand_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return bootstrap_means(labelled(read_table(spark, folder, "rental_hours")).select(
        "station_id", "datetime", "count"), "station_id", "count")


def run_demand_ridge_path(spark: SparkSession, folder: str) -> DataFrame:
    rentals = labelled(read_table(spark, folder, "rental_hours"))
    return coefficient_path(rentals.filter(~held_out(rentals)), PATH_FEATURES, "count", PATH_ALPHAS)
