"""Reference SQL (DuckDB dialect) for the web-log reports, over tables
registered as views under their own names. Tests run it beside the Spark
jobs and compare results."""

# Parsed lines: 12+ tokens, bracketed +08:00 time, all-digit bytes.
EXTRACTED_CTE = r"""
tok AS (SELECT line, source_file, string_split(line, ' ') AS t FROM access_log),
parsed AS (
  SELECT t[1] AS ip,
         CASE WHEN starts_with(t[4], '[') AND ends_with(t[5], ']')
              THEN try_strptime(substr(t[4], 2) || ' ' || substr(t[5], 1, length(t[5]) - 1),
                                '%d/%b/%Y:%H:%M:%S %z') END AS ts,
         replace(t[12], '"', '') AS url,
         CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS traffic,
         source_file, len(t) AS n
  FROM tok),
extracted AS (
  SELECT ip, ts, url, traffic, source_file FROM parsed
  WHERE n >= 12 AND ts IS NOT NULL AND traffic IS NOT NULL)
"""

# Region of each address by inclusive range lookup, 'unknown' when none.
def _region_cte(src: str, name: str) -> str:
    return rf"""
{name}_num AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '(\d{{1,3}})\.(\d{{1,3}})\.(\d{{1,3}})\.(\d{{1,3}})')
                  AND CAST(regexp_extract(ip, '^(\d+)', 1) AS BIGINT) <= 255
                  AND CAST(regexp_extract(ip, '^\d+\.(\d+)', 1) AS BIGINT) <= 255
                  AND CAST(regexp_extract(ip, '^\d+\.\d+\.(\d+)', 1) AS BIGINT) <= 255
                  AND CAST(regexp_extract(ip, '^\d+\.\d+\.\d+\.(\d+)', 1) AS BIGINT) <= 255
             THEN CAST(regexp_extract(ip, '^(\d+)', 1) AS BIGINT) * 16777216
                + CAST(regexp_extract(ip, '^\d+\.(\d+)', 1) AS BIGINT) * 65536
                + CAST(regexp_extract(ip, '^\d+\.\d+\.(\d+)', 1) AS BIGINT) * 256
                + CAST(regexp_extract(ip, '^\d+\.\d+\.\d+\.(\d+)', 1) AS BIGINT) END AS ipnum
  FROM {src}),
{name} AS (
  SELECT p.*, coalesce(r.region, 'unknown') AS region
  FROM {name}_num p LEFT JOIN ip_ranges r ON p.ipnum BETWEEN r.start_num AND r.end_num)
"""


# Clean content visits of the site, with region and +08:00 day.
VISITS_CTE = EXTRACTED_CTE + r""",
rest AS (
  SELECT *, CASE WHEN starts_with(url, 'http://www.learnhub.example/') THEN substr(url, 29) END AS r
  FROM extracted),
segs AS (SELECT *, string_split(r, '/') AS s FROM rest WHERE r IS NOT NULL AND position('?' IN r) = 0),
typed AS (
  SELECT url, CASE WHEN len(s) = 1 THEN '' ELSE s[1] END AS cms_type,
         CASE WHEN len(s) = 1 THEN 0
              WHEN regexp_full_match(s[2], '[0-9]+') THEN TRY_CAST(s[2] AS BIGINT) END AS cms_id,
         traffic, ip, ts, len(s) AS ns
  FROM segs),
content AS (SELECT * FROM typed WHERE ns <= 2 AND cms_id IS NOT NULL),""" + _region_cte("content", "located") + r""",
visits AS (
  SELECT url, cms_type, cms_id, traffic, ip, region, ts,
         strftime(epoch_ms(CAST((epoch(ts) + 28800) * 1000 AS BIGINT)), '%Y%m%d') AS day
  FROM located)
"""

ACCESS_LOG_EXTRACT_SQL = "WITH " + EXTRACTED_CTE + " SELECT * FROM extracted"

ACCESS_LOG_CLEAN_SQL = "WITH " + VISITS_CTE + " SELECT * FROM visits"

TOP_CONTENT_SQL = "WITH " + VISITS_CTE + """
SELECT day, cms_id, count(*) AS times FROM visits WHERE cms_type = 'video' GROUP BY day, cms_id"""

TOP_CONTENT_BY_REGION_SQL = "WITH " + VISITS_CTE + """,
counts AS (SELECT day, region, cms_id, count(*) AS times FROM visits
           WHERE cms_type = 'video' GROUP BY day, region, cms_id),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY day, region ORDER BY times DESC) AS INTEGER)
                  AS times_rank FROM counts)
SELECT day, region, cms_id, times, times_rank FROM ranked WHERE times_rank <= 3"""

VISITS_BY_REGION_SQL = "WITH " + EXTRACTED_CTE + "," + _region_cte("extracted", "located") + """
SELECT region, count(*) AS visits, count(DISTINCT ip) AS visitors FROM located GROUP BY region"""

TOP_URLS_PER_HOST_SQL = "WITH " + EXTRACTED_CTE + r""",
hosts AS (SELECT lower(regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/?#:]+)', 1)) AS host, url
          FROM extracted WHERE regexp_matches(url, '^[hH][tT][tT][pP][sS]?://[^/?#]+')),
counts AS (SELECT host, url, count(*) AS count FROM hosts GROUP BY host, url),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY host ORDER BY count DESC, url) AS INTEGER)
                  AS rank FROM counts)
SELECT host, url, count, rank FROM ranked WHERE rank <= 3"""

VISITS_CUBE_SQL = "WITH " + VISITS_CTE + """
SELECT day, region, cms_type, CAST(grouping(day, region, cms_type) AS BIGINT) AS grouping_id,
       count(*) AS visits, CAST(sum(traffic) AS BIGINT) AS traffic
FROM visits GROUP BY CUBE (day, region, cms_type)"""

DAILY_UNIQUE_VISITORS_SQL = "WITH " + VISITS_CTE + """
SELECT day, cms_type, count(DISTINCT ip) AS visitors, count(*) AS visits FROM visits GROUP BY day, cms_type"""

CONTENT_KEY_SKEW_SQL = "WITH " + VISITS_CTE + """,
counts AS (SELECT cms_type, cms_id, count(*) AS visits FROM visits GROUP BY cms_type, cms_id)
SELECT cms_type, cms_id, visits, visits / (SELECT count(*) FROM visits) AS share,
       row_number() OVER (ORDER BY visits DESC, cms_type, cms_id) AS rank
FROM counts"""

VISITOR_DIMENSION_SQL = "WITH " + VISITS_CTE + """,
dim AS (SELECT ip, row_number() OVER (ORDER BY ip) AS visitor_id FROM (SELECT DISTINCT ip FROM visits))
SELECT d.visitor_id, v.ip, v.cms_type, v.cms_id, count(*) AS visits
FROM visits v JOIN dim d USING (ip) GROUP BY d.visitor_id, v.ip, v.cms_type, v.cms_id"""

ROUTE_ACCESS_BY_TYPE_SQL = "WITH " + VISITS_CTE + """,
routed AS (SELECT *, CASE WHEN cms_type = 'video' THEN 'video'
                          WHEN cms_type IN ('article', 'code') THEN 'article'
                          WHEN cms_id = 0 THEN 'home' ELSE 'other' END AS route FROM visits)
SELECT route, count(*) AS rows, count(DISTINCT day) AS days FROM routed GROUP BY route"""

ARCHIVE_OLD_DAYS_SQL = "WITH " + VISITS_CTE + """
SELECT CASE WHEN day < '20261101' THEN 'archive' ELSE 'live' END AS location, day, count(*) AS rows
FROM visits GROUP BY 1, 2"""

DAILY_WEBLOG_JOB_SQL = "WITH " + VISITS_CTE + " SELECT * FROM visits WHERE day = '20261103'"

CONTENT_VISITORS_SQL = "WITH " + VISITS_CTE + """
SELECT cms_type, cms_id, count(*) AS visits, count(DISTINCT ip) AS visitors FROM visits GROUP BY cms_type, cms_id"""

URL_PREFIX_SELECTIVITY_SQL = "WITH " + EXTRACTED_CTE + """,
lens AS (SELECT unnest([10, 20, 30, 40, 50, 60]) AS length)
SELECT CAST(length AS INTEGER) AS length, count(DISTINCT substr(url, 1, length)) AS distinct_prefixes,
       count(*) AS rows, count(DISTINCT substr(url, 1, length)) / count(*) AS selectivity
FROM extracted, lens WHERE url IS NOT NULL GROUP BY length"""

VISITS_WITH_CONTENT_TOTALS_SQL = "WITH " + VISITS_CTE + """
SELECT ip, ts, day, cms_type, cms_id,
       count(*) OVER (PARTITION BY cms_type, cms_id) AS content_visits,
       count(*) OVER (PARTITION BY cms_type, cms_id) / count(*) OVER () AS share
FROM visits"""
