SELECT scheme_code, latest_nav_date, arg_max(nav, nav_date) AS latest_nav,
    latest_nav::DOUBLE / arg_max(nav, nav_date)
        FILTER (nav_date <= latest_nav_date - to_years(1)) - 1 AS return_1y,
    (latest_nav::DOUBLE / arg_max(nav, nav_date)
        FILTER (nav_date <= latest_nav_date - to_years(3))) ** (1 / 3) - 1 AS cagr_3y,
    (latest_nav::DOUBLE / arg_max(nav, nav_date)
        FILTER (nav_date <= latest_nav_date - to_years(5))) ** (1 / 5) - 1 AS cagr_5y,
    (latest_nav::DOUBLE / arg_max(nav, nav_date)
        FILTER (nav_date <= latest_nav_date - to_years(10))) ** (1 / 10) - 1 AS cagr_10y,
    nullif(count(ratio), 0) AS trading_days,
    sqrt(252) * stddev_samp(ratio - 1) AS annualized_volatility,
    min(nav::DOUBLE / peak - 1) AS maximum_drawdown,
    bool_or(outcome <> 'unchanged') AS refreshed
FROM merged_price_steps ANTI JOIN stream_break_alerts USING (scheme_code)
GROUP BY scheme_code, latest_nav_date
