SELECT scheme_code, nav_date, max(nav) AS nav, count(*) AS source_rows
FROM load_nav_history
WHERE scheme_code IS NOT NULL AND nav_date IS NOT NULL
GROUP BY ALL
