"""Reference SQL (DuckDB dialect) for passenger features and summaries,
over the ``passengers`` view."""

from quarry.plans.passengers import AGE_SPLITS, NUMERIC_FIELDS, RARE_TICKET_MAX, TITLE_GROUPS

_TITLE_CASE = "CASE raw_title " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in TITLE_GROUPS.items()) + " ELSE raw_title END"

_BUCKET_CASE = "CASE " + " ".join(
    f"WHEN age2 >= {lo} AND age2 {'<' if i < len(AGE_SPLITS) - 2 else '<='} {hi} THEN {float(i)}"
    for i, (lo, hi) in enumerate(zip(AGE_SPLITS, AGE_SPLITS[1:]))) + " END"

PASSENGER_FEATURES_SQL = rf"""
WITH p AS (SELECT *, string_split(ticket, ' ')[-1] AS t FROM passengers),
c AS (
  SELECT *, CASE WHEN length(t) < 4 THEN '1' WHEN length(t) = 4 THEN substr(t, 1, 1) || '0'
                 ELSE substr(t, 1, 3) END AS code0,
         coalesce(substr(cabin, 1, 1), 'U') AS deck, coalesce(embarked, 'S') AS emb,
         regexp_extract(name, ', ([^.]*)\.', 1) AS raw_title, sib_sp + parch AS fellow,
         split_part(name, ',', 1) AS surname
  FROM p WHERE t <> 'LINE'),
c2 AS (SELECT *, {_TITLE_CASE} AS title FROM c),
held AS (SELECT code0, count(*) AS n FROM c2 GROUP BY code0),
means AS (SELECT title, pclass, avg(age) AS m FROM c2 WHERE survived IS NOT NULL AND age IS NOT NULL
          GROUP BY title, pclass),
f AS (
  SELECT c2.*, CASE WHEN held.n <= {RARE_TICKET_MAX} THEN '0' ELSE code0 END AS ticket_code,
         coalesce(c2.age, means.m, 0.0) AS age2
  FROM c2 JOIN held USING (code0) LEFT JOIN means USING (title, pclass))
SELECT passenger_id, deck, ticket_code, emb AS embarked, title, age2 AS age,
       CAST({_BUCKET_CASE} AS DOUBLE) AS age_bucket, CAST(fellow AS INTEGER) AS fellow,
       CASE WHEN fellow = 0 THEN 'Alone' WHEN fellow <= 3 THEN 'Small' ELSE 'Large' END AS fellow_type,
       surname
FROM f"""

FAMILY_OUTCOME_FLAGS_SQL = """
WITH p AS (SELECT *, split_part(name, ',', 1) AS surname, sib_sp + parch AS fellow FROM passengers),
w AS (
  SELECT *, CASE WHEN survived IS NOT NULL AND sex = 'female' AND age < 60 AND survived = 0 AND fellow > 0
                 THEN 1 ELSE 0 END AS w1,
            CASE WHEN survived IS NOT NULL AND sex = 'male' AND age >= 18 AND survived = 1 AND fellow > 1
                 THEN 1 ELSE 0 END AS w2
  FROM p),
f AS (SELECT surname, sum(w1) AS c1, sum(w2) AS c2 FROM w GROUP BY surname)
SELECT passenger_id, surname,
       CAST(CASE WHEN f.c1 - w.w1 > 0 THEN 1 WHEN f.c2 - w.w2 > 0 THEN 2 ELSE 0 END AS INTEGER) AS family_type
FROM w JOIN f USING (surname)"""

SURVIVAL_BY_AGE_BIN_SQL = """
SELECT CAST(floor(age / 10) * 10 AS DOUBLE) AS bin, sex, count(*) AS passengers,
       CAST(sum(survived) AS BIGINT) AS survivors, sum(survived) / count(*) AS rate
FROM passengers WHERE survived IS NOT NULL AND age IS NOT NULL GROUP BY 1, 2"""

PASSENGER_FOLDS_SQL = """
WITH t AS (
  SELECT passenger_id, survived,
         row_number() OVER (PARTITION BY survived ORDER BY md5(CAST(passenger_id AS VARCHAR)), passenger_id) - 1 AS i
  FROM passengers WHERE survived IS NOT NULL)
SELECT passenger_id, survived, CAST(i % 5 AS INTEGER) AS fold FROM t"""

PASSENGER_STRATIFIED_SAMPLE_SQL = """
WITH r AS (
  SELECT pclass, sex,
         row_number() OVER (PARTITION BY pclass, sex ORDER BY md5(CAST(passenger_id AS VARCHAR)), passenger_id) AS k,
         count(*) OVER (PARTITION BY pclass, sex) AS n
  FROM passengers),
s AS (SELECT pclass, sex, max(n) AS n, count(*) FILTER (WHERE k <= ceil(0.1 * n)) AS sampled
      FROM r GROUP BY pclass, sex),
tot AS (SELECT sum(n) AS all_n, sum(sampled) AS all_s FROM s)
SELECT pclass, sex, n, sampled, n / all_n AS overall_share, sampled / all_s AS sample_share,
       100 * (sampled / all_s) / (n / all_n) - 100 AS bias_pct
FROM s, tot"""

PASSENGER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count({f}) AS count, count(*) - count({f}) AS nulls,
       avg(CAST({f} AS DOUBLE)) AS mean,
       CASE WHEN count({f}) >= 2 THEN stddev_samp(CAST({f} AS DOUBLE)) END AS stddev,
       CAST(min({f}) AS DOUBLE) AS min, CAST(max({f}) AS DOUBLE) AS max FROM passengers"""
    for f in NUMERIC_FIELDS)

PASSENGER_CLASS_CONTRAST_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count({f}) AS total,
       avg(CASE WHEN survived = 1 THEN CAST({f} AS DOUBLE) END)
         - avg(CASE WHEN survived = 0 THEN CAST({f} AS DOUBLE) END) AS delta
FROM passengers WHERE survived IS NOT NULL"""
    for f in ["pclass", "age", "sib_sp", "parch", "fare"])
