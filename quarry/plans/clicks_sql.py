"""Reference SQL (DuckDB dialect) for the click jobs, over the click topic
registered as view ``click_feed``. A stream's final result must equal these
batch answers."""

PARSED_CTE = r"""
rec AS (SELECT partition, "offset", timestamp, decode(value) AS value FROM click_feed),
fields AS (SELECT *, string_split(value, chr(9)) AS f FROM rec),
parsed AS (
  SELECT partition, "offset", timestamp, value, f[1] AS ip,
         try_strptime(f[2] || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS ts,
         string_split(f[3], ' ')[2] AS path,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS status_code,
         f[5] AS referrer, len(f) AS n
  FROM fields),
wellformed AS (
  SELECT *, CASE WHEN regexp_full_match(path, '/class/[0-9]+\.html')
                 THEN TRY_CAST(regexp_extract(path, '^/class/([0-9]+)\.html$', 1) AS BIGINT) END AS cid,
         strftime(epoch_ms(CAST((epoch(ts) + 28800) * 1000 AS BIGINT)), '%Y%m%d') AS day
  FROM parsed
  WHERE n >= 5 AND ts IS NOT NULL AND path IS NOT NULL AND path <> '' AND status_code IS NOT NULL),
clicks AS (
  SELECT partition, "offset", ip, ts, day, cid AS course_id, status_code, referrer, value
  FROM wellformed WHERE cid IS NOT NULL AND cid <> 0)
"""

CLEAN_CLICKS_SQL = "WITH " + PARSED_CTE + """
SELECT partition, "offset", ip, ts, day, course_id, status_code, referrer FROM clicks"""

COURSE_CLICKS_SQL = "WITH " + PARSED_CTE + """
SELECT day, course_id, count(*) AS clicks FROM clicks GROUP BY day, course_id"""

REFERRER_CLICKS_SQL = "WITH " + PARSED_CTE + r""",
parts AS (SELECT day, course_id, lower(split_part(referrer, '://', 1)) AS scheme,
                 split_part(substr(referrer, position('://' IN referrer) + 3), '#', 1) AS place
          FROM clicks WHERE position('://' IN referrer) > 0),
found AS (SELECT day, course_id, split_part(split_part(split_part(place, '/', 1), '?', 1), ':', 1) AS ref_host,
                substr(place, length(split_part(split_part(place, '/', 1), '?', 1)) + 1) AS rest
         FROM parts WHERE scheme IN ('http', 'https')),
refs AS (SELECT * FROM found WHERE ref_host <> '' AND rest NOT IN ('', '/', '?', '/?'))
SELECT day, ref_host, course_id, count(*) AS clicks FROM refs GROUP BY day, ref_host, course_id"""

DAILY_TOP_KEYWORDS_SQL = "WITH " + PARSED_CTE + r""",
firsts AS (
  SELECT day, ip,
         list_filter(string_split(regexp_extract(referrer, '\?([^#]*)', 1), '&'),
                     lambda p: string_split(p, '=')[1] IN ('q', 'wd', 'query', 'p'))[1] AS first
  FROM clicks),
words AS (
  SELECT day, ip,
         lower(trim(url_decode(replace(CASE WHEN position('=' IN first) > 0
                                            THEN substr(first, position('=' IN first) + 1)
                                            ELSE '' END, '+', ' ')))) AS keyword
  FROM firsts WHERE first IS NOT NULL),
counts AS (SELECT day, keyword, count(DISTINCT ip) AS users FROM words WHERE keyword <> '' GROUP BY day, keyword),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY users DESC) AS INTEGER) AS rank FROM counts)
SELECT day, keyword, users, rank FROM ranked WHERE rank <= 3"""

DISTINCT_CLICKS_SQL = "WITH " + PARSED_CTE + """,
firsts AS (
  SELECT value, ip, ts, CASE WHEN cid <> 0 THEN cid END AS course_id, partition, "offset",
         row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies
  FROM wellformed)
SELECT value, ip, ts, course_id, partition AS first_partition, "offset" AS first_offset, copies
FROM firsts WHERE rn = 1"""

COURSE_CLICKS_HOURLY_SQL = "WITH " + PARSED_CTE + """,
w AS (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, course_id, ip FROM clicks)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, course_id,
       count(*) AS clicks, count(DISTINCT ip) AS users
FROM w GROUP BY window_start, course_id"""

COURSE_CLICKS_SLIDING_SQL = "WITH " + PARSED_CTE + """,
w AS (SELECT to_timestamp(floor(epoch(ts) / 300) * 300 - k * 300) AS window_start, course_id
      FROM clicks, (VALUES (0), (1)) AS s(k))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, course_id, count(*) AS clicks
FROM w GROUP BY window_start, course_id"""

CLICK_SESSIONS_SQL = "WITH " + PARSED_CTE + """,
dist AS (SELECT DISTINCT value, ip, ts, course_id FROM clicks),
times AS (SELECT DISTINCT ip, ts FROM dist),
flags AS (
  SELECT ip, ts,
         CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
                OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 1800
              THEN 1 ELSE 0 END AS nw
  FROM times),
sess AS (SELECT ip, ts, sum(nw) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM flags),
j AS (SELECT d.ip, d.ts, d.course_id, s.s FROM dist d JOIN sess s USING (ip, ts)),
fc AS (SELECT ip, s, course_id, min(ts) AS f FROM j GROUP BY ip, s, course_id),
cl AS (SELECT ip, s, list(course_id ORDER BY f, course_id) AS courses FROM fc GROUP BY ip, s),
agg AS (SELECT ip, s, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
               count(*) AS clicks FROM j GROUP BY ip, s)
SELECT a.ip, a.session_start, a.session_end, a.clicks, c.courses FROM agg a JOIN cl c USING (ip, s)"""
