SELECT
    scheme_code,
    CASE WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d\d-\d\d')
         THEN try_cast(trim(date, ' ') AS DATE) END AS nav_date,
    CASE WHEN regexp_full_match(trim(nav, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(nav, ' ') AS DECIMAL(18, 4)) END AS nav,
    scheme_name,
    isin
FROM nav_history
