"""Reference SQL (DuckDB dialect) for the coupon checks that are plain
table logic: merchant validation and feedback history."""

VALIDATE_MERCHANTS_SQL = r"""
WITH f AS (SELECT lower(trim(name)) AS k, min(id) AS first FROM merchants GROUP BY 1)
SELECT id, name,
       CASE WHEN id <> f.first THEN 'duplicate_name'
            WHEN business_license_url IS NULL OR regexp_full_match(business_license_url, '\s*')
              OR phone IS NULL OR regexp_full_match(phone, '\s*')
              OR address IS NULL OR regexp_full_match(address, '\s*') THEN 'missing_field'
            WHEN NOT regexp_full_match(phone, '1[0-9]{10}') THEN 'bad_phone'
            ELSE 'ok' END AS code,
       CASE WHEN phone IS NOT NULL THEN substr(phone, 1, 3) || '****' || substr(phone, 8) END AS phone_mask
FROM merchants m JOIN f ON lower(trim(m.name)) = f.k"""

FEEDBACK_HISTORY_SQL = r"""
WITH v AS (
  SELECT user_id, request_id, ts, lower(trim(feedback_type)) AS type, template_id, comment
  FROM pass_requests
  WHERE kind = 'feedback' AND lower(trim(feedback_type)) IN ('pass', 'app')
    AND comment IS NOT NULL AND NOT regexp_full_match(comment, '\s*'))
SELECT user_id, request_id, ts, type, template_id, comment,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, request_id DESC) AS INTEGER) AS pos
FROM v"""
