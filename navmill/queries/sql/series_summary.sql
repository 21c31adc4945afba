WITH staged AS (
    SELECT 'all' AS stage, * FROM fund_daily_returns
    UNION ALL SELECT 'clean', * FROM clean_returns)
SELECT stage, count(nav_date) AS nav_rows, count(DISTINCT staged.scheme_code) AS schemes,
    min(nav_date) AS earliest_date, max(nav_date) AS latest_date,
    count(daily_return) AS calculated_returns,
    count(DISTINCT broken.scheme_code) AS broken_schemes,
    broken_schemes / nullif(schemes, 0) AS broken_share
FROM (VALUES ('all'), ('clean')) stages(stage)
LEFT JOIN staged USING (stage)
LEFT JOIN excluded_schemes broken ON broken.scheme_code = staged.scheme_code
GROUP BY stage
