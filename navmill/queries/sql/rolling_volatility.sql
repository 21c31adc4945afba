SELECT scheme_code, nav_date,
    stddev_samp(daily_return) OVER last_year * sqrt(252) AS annualized_volatility,
    sqrt(sum(least(daily_return, 0) ** 2) OVER last_year) AS annualized_downside_deviation
FROM clean_returns
WHERE daily_return IS NOT NULL
WINDOW last_year AS (PARTITION BY scheme_code ORDER BY nav_date ROWS 251 PRECEDING)
QUALIFY count(*) OVER last_year = 252
