"""Reference SQL (DuckDB dialect) for rental-demand features and metrics,
over the ``rental_hours`` view (hours read on the UTC clock)."""

DEMAND_CALENDAR_FEATURES_SQL = """
WITH u AS (SELECT datetime, station_id, datetime AT TIME ZONE 'UTC' AS t FROM rental_hours)
SELECT datetime, station_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour,
       CAST(isodow(t) - 1 AS INTEGER) AS weekday, isodow(t) = 7 AS is_sunday,
       strftime(t, '%Y%m') AS year_month, CAST(floor(epoch(datetime) / 3600) AS BIGINT) AS hours_since_epoch
FROM u"""

DEMAND_TARGET_BINS_SQL = """
WITH k AS (
  SELECT workingday, CAST(hour(datetime AT TIME ZONE 'UTC') AS INTEGER) AS hour, avg(count) AS mean_count
  FROM rental_hours WHERE count IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY mean_count, workingday, hour) AS r, count(*) OVER () AS m FROM k)
SELECT workingday, hour, mean_count, CAST(floor(7 * (r - 1) / m) AS INTEGER) AS bin FROM r"""

DEMAND_BASELINE_METRICS_SQL = """
WITH lab AS (
  SELECT *, hour(datetime AT TIME ZONE 'UTC') AS hour, day(datetime AT TIME ZONE 'UTC') AS d
  FROM rental_hours WHERE count IS NOT NULL),
means AS (SELECT workingday, hour, avg(count) AS p FROM lab WHERE d <> 19 GROUP BY 1, 2),
s AS (SELECT CAST(t.count AS DOUBLE) AS y, m.p FROM lab t JOIN means m USING (workingday, hour) WHERE t.d = 19)
SELECT count(*) AS n, avg((p - y) ^ 2) AS mse, sqrt(avg((p - y) ^ 2)) AS rmse, avg(abs(p - y)) AS mae,
       1 - sum((p - y) ^ 2) / nullif(sum((y - (SELECT avg(y) FROM s)) ^ 2), 0) AS r2,
       sqrt(avg((ln(1 + p) - ln(1 + y)) ^ 2)) AS rmsle
FROM s"""

DEMAND_CORRELATIONS_SQL = """
WITH c AS (
  SELECT corr(temp, count) AS temp, corr(atemp, count) AS atemp, corr(humidity, count) AS humidity,
         corr(windspeed, count) AS windspeed, corr(casual, count) AS casual,
         corr(registered, count) AS registered
  FROM rental_hours WHERE count IS NOT NULL),
l AS (UNPIVOT c ON temp, atemp, humidity, windspeed, casual, registered INTO NAME feature VALUE corr)
SELECT feature, corr, CAST(row_number() OVER (ORDER BY abs(corr) DESC, feature) AS INTEGER) AS rank FROM l"""
