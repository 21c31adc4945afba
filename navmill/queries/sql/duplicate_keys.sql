SELECT *, count(*) AS cnt
FROM (
    SELECT 'nav_history' AS table_name, scheme_code, nav_date FROM load_nav_history
    UNION ALL
    SELECT 'scheme_master', scheme_code, NULL FROM scheme_master)
GROUP BY ALL
HAVING cnt > 1
