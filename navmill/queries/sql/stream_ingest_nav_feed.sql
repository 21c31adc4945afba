WITH typed AS (SELECT DISTINCT
    feed_id,
    received_at,
    scheme_code,
    CASE WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d\d-\d\d')
         THEN try_cast(trim(date, ' ') AS DATE) END AS nav_date,
    CASE WHEN regexp_full_match(trim(nav, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(nav, ' ') AS DECIMAL(18, 4)) END AS nav
FROM nav_feed)
SELECT *,
    CASE WHEN scheme_code IS NULL THEN 'no_scheme'
         WHEN nav_date IS NULL THEN 'bad_date'
         WHEN coalesce(nav, 0) <= 0 THEN 'bad_nav' END AS reject_reason
FROM typed
