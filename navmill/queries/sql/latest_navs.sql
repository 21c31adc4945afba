SELECT scheme_code, min(nav_date) AS first_nav_date, max(nav_date) AS latest_nav_date,
    arg_max(nav, nav_date) AS latest_nav
FROM daily_navs
WHERE nav IS NOT NULL
GROUP BY ALL
