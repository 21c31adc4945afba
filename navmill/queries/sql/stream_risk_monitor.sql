SELECT scheme_code, max(nav_date) AS latest_nav_date, arg_max(nav, nav_date) AS latest_nav,
    count(daily_return) AS return_observations,
    sqrt(252) * stddev_samp(daily_return) AS annualized_volatility,
    arg_max(fall, nav_date) AS current_drawdown, min(fall) AS maximum_drawdown
FROM (
    SELECT *, nav::DOUBLE / max(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) - 1 AS fall
    FROM fund_daily_returns)
GROUP BY ALL
