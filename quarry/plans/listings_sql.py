"""Reference SQL (DuckDB dialect) for listing reports, over the listing
tables registered as views under their own names."""

# Search documents' facet fields: listings with their first detail row.
_DOCS = """
docs AS (
  SELECT h.id AS house_id, h.price, h.status, lower(trim(h.city_en_name)) AS city,
         h.region_en_name AS region, d.rent_way
  FROM house h
  JOIN (SELECT house_id, arg_min(rent_way, id) AS rent_way FROM house_detail GROUP BY house_id) d
    ON d.house_id = h.id)"""

LISTING_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(description, ' ')) AS word FROM house_detail WHERE description IS NOT NULL)
WHERE word <> '' GROUP BY word"""

LISTING_PRICE_PIVOT_SQL = """
SELECT lower(trim(city_en_name)) AS city,
       count(*) FILTER (WHERE price < 1000) AS lt_1000,
       count(*) FILTER (WHERE price >= 1000 AND price < 3000) AS from_1000_to_3000,
       count(*) FILTER (WHERE price >= 3000) AS ge_3000
FROM house GROUP BY 1"""

LISTING_ORDER_STATISTICS_SQL = """
WITH long AS (
  SELECT 'price' AS column_name, CAST(price AS BIGINT) AS value FROM house WHERE price IS NOT NULL
  UNION ALL SELECT 'area', CAST(area AS BIGINT) FROM house WHERE area IS NOT NULL
  UNION ALL SELECT 'watch_times', CAST(watch_times AS BIGINT) FROM house WHERE watch_times IS NOT NULL),
ranked AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS k,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM long)
SELECT column_name, k, value FROM ranked
WHERE k IN (1, 10, 100, 1000) OR k = CAST(ceil(n / 2) AS BIGINT)"""

LISTING_REFERENCE_CHECK_SQL = """
SELECT 'orphan_detail' AS issue, d.id AS ref_id, d.house_id
FROM house_detail d WHERE NOT EXISTS (SELECT 1 FROM house h WHERE h.id = d.house_id)
UNION ALL
SELECT 'missing_detail', h.id, h.id
FROM house h WHERE NOT EXISTS (SELECT 1 FROM house_detail d WHERE d.house_id = h.id)
UNION ALL
SELECT 'station_off_line', id, house_id FROM house_detail
WHERE subway_line_id IS NOT NULL AND subway_station_id IS NOT NULL AND subway_station_id // 100 <> subway_line_id
UNION ALL
SELECT 'orphan_event', e.event_id, e.house_id
FROM (SELECT DISTINCT event_id, house_id FROM house_events WHERE house_id IS NOT NULL) e
WHERE NOT EXISTS (SELECT 1 FROM house h WHERE h.id = e.house_id)"""

HOT_LISTINGS_SQL = """
WITH f AS (SELECT DISTINCT event_id, house_id FROM house_events WHERE kind = 'finish'),
s AS (SELECT house_id, count(*) AS score FROM f GROUP BY house_id),
b AS (SELECT s.house_id, s.score, lower(trim(h.city_en_name)) AS city FROM s JOIN house h ON h.id = s.house_id),
r AS (SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY score DESC, house_id) AS INTEGER) AS rank,
             house_id, score FROM b)
SELECT city, rank, house_id, score FROM r WHERE rank <= 10"""

BROWSE_LISTINGS_SQL = """
WITH m AS (SELECT * FROM house
           WHERE status = 1 AND lower(trim(city_en_name)) = 'northvale' AND distance_to_subway <> -1),
r AS (SELECT CAST(row_number() OVER (ORDER BY distance_to_subway, id) AS INTEGER) AS position, id,
             distance_to_subway, price, title, (SELECT count(*) FROM m) AS total FROM m)
SELECT position, id, distance_to_subway, price, title, total FROM r WHERE position > 20 AND position <= 30"""

OWNER_LISTINGS_SQL = """
WITH m AS (SELECT * FROM house
           WHERE status <> 3 AND create_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
             AND create_time < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND contains(lower(title), 'mor'))
SELECT admin_id, id, CAST(row_number() OVER (PARTITION BY admin_id ORDER BY create_time DESC, id) AS INTEGER) AS pos,
       status, create_time, count(*) OVER (PARTITION BY admin_id) AS total
FROM m"""

LISTING_FACETS_SQL = "WITH " + _DOCS + """,
approved AS (SELECT * FROM docs WHERE status = 1)
SELECT city, 'region' AS facet, coalesce(region, 'none') AS value, count(*) AS listings FROM approved GROUP BY 1, 2, 3
UNION ALL SELECT city, 'rent_way', CAST(rent_way AS VARCHAR), count(*) FROM approved GROUP BY 1, 2, 3
UNION ALL SELECT city, 'price', '*-1000', count(*) FROM approved WHERE price <= 1000 GROUP BY 1
UNION ALL SELECT city, 'price', '1000-3000', count(*) FROM approved WHERE price BETWEEN 1000 AND 3000 GROUP BY 1
UNION ALL SELECT city, 'price', '3000-*', count(*) FROM approved WHERE price >= 3000 GROUP BY 1"""

LISTING_ROLLUP_SQL = """
SELECT lower(trim(city_en_name)) AS city, region_en_name AS region,
       CAST(grouping(lower(trim(city_en_name)), region_en_name) AS BIGINT) AS grouping_id,
       count(*) AS listings, avg(price) AS mean_price
FROM house GROUP BY ROLLUP (lower(trim(city_en_name)), region_en_name)"""

LISTING_PRICE_STANDING_SQL = """
SELECT id, lower(trim(city_en_name)) AS city, price,
       count(*) OVER (PARTITION BY lower(trim(city_en_name)) ORDER BY price DESC
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS listings_at_least
FROM house WHERE price IS NOT NULL"""
