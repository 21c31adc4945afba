SELECT scheme_code, date_trunc('month', nav_date)::DATE AS month,
    arg_min(nav, nav_date) AS beginning_nav, arg_max(nav, nav_date) AS ending_nav,
    ending_nav::DOUBLE / beginning_nav - 1 AS monthly_return
FROM clean_returns
GROUP BY 1, 2
