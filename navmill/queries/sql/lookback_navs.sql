SELECT scheme_code, latest_nav_date, arg_max(nav, nav_date) AS latest_nav,
    arg_max(nav, nav_date) FILTER (nav_date <= latest_nav_date - to_years(1)) AS nav_1y_ago,
    arg_max(nav, nav_date) FILTER (nav_date <= latest_nav_date - to_years(3)) AS nav_3y_ago,
    arg_max(nav, nav_date) FILTER (nav_date <= latest_nav_date - to_years(5)) AS nav_5y_ago,
    arg_max(nav, nav_date) FILTER (nav_date <= latest_nav_date - to_years(10)) AS nav_10y_ago
FROM (SELECT *, max(nav_date) OVER (PARTITION BY scheme_code) AS latest_nav_date FROM clean_returns)
GROUP BY scheme_code, latest_nav_date
