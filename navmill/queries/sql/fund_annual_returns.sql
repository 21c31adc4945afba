SELECT scheme_code, year(nav_date) AS year,
    arg_min(nav, nav_date) AS beginning_nav, arg_max(nav, nav_date) AS ending_nav,
    ending_nav::DOUBLE / beginning_nav - 1 AS annual_return
FROM clean_returns
GROUP BY 1, 2
