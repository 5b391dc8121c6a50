"""Reference SQL (DuckDB dialect) for the running event-value cube: the
stream's final table must equal this batch answer over ``events``."""

EVENT_VALUE_CUBE_SQL = """
SELECT event_type, CAST(ts AS DATE) AS day,
       CAST(grouping(event_type, CAST(ts AS DATE)) AS BIGINT) AS grouping_id,
       count(*) AS rows, avg(value) AS mean_value
FROM events GROUP BY CUBE (event_type, CAST(ts AS DATE))"""
