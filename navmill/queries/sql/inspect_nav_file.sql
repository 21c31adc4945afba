WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM nav_history)
        t(scheme_code, date, nav, scheme_name, isin)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
SELECT column_name,
    if(column_name = 'scheme_code', 'bigint', 'string') AS data_type,
    missing_count,
    (SELECT count(*) FROM nav_history) AS total_rows,
    (SELECT count(*) FROM nav_history)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_history)) AS duplicate_rows
FROM nulls
