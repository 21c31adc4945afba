WITH spans AS (
    SELECT l.*, l.latest_nav::DOUBLE AS price, d.nav AS first_nav,
        latest_nav_date - first_nav_date AS days
    FROM latest_navs l
    JOIN daily_navs d ON d.scheme_code = l.scheme_code AND nav_date = first_nav_date)
SELECT scheme_code, latest_nav_date, latest_nav, first_nav_date, nav_1y_ago, nav_3y_ago, nav_5y_ago,
    if(nav_1y_ago > 0, price / nav_1y_ago - 1, NULL) AS return_1y,
    if(nav_3y_ago > 0 AND price >= 0, (price / nav_3y_ago) ** (1 / 3) - 1, NULL) AS cagr_3y,
    if(nav_5y_ago > 0 AND price >= 0, (price / nav_5y_ago) ** (1 / 5) - 1, NULL) AS cagr_5y,
    if(least(days, first_nav, price) > 0, (price / first_nav) ** (365.25e0 / days) - 1, NULL)
        AS cagr_since_inception
FROM spans LEFT JOIN pivot_horizon_navs USING (scheme_code)
