SELECT scheme_code, latest_nav_date, horizon, target_date,
    arg_max_null(nav, nav_date) AS historical_nav, max(nav_date) AS historical_nav_date
FROM horizon_targets JOIN daily_navs USING (scheme_code)
WHERE nav_date <= target_date
GROUP BY ALL
HAVING historical_nav IS NOT NULL
