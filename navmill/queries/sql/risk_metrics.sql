SELECT scheme_code,
    count(*) AS trading_days,
    avg(r) AS avg_daily_return,
    stddev_samp(r) AS daily_volatility,
    daily_volatility * sqrt(252) AS annualized_volatility,
    min(r) AS worst_daily_return,
    max(r) AS best_daily_return,
    count(*) FILTER (r > 0) AS positive_days,
    count(*) FILTER (r < 0) AS negative_days,
    positive_days / trading_days AS positive_day_ratio,
    sqrt(avg(least(r, 0) ** 2)) AS downside_deviation,
    downside_deviation * sqrt(252) AS annualized_downside_deviation
FROM (SELECT scheme_code, daily_return AS r FROM clean_returns WHERE r IS NOT NULL)
GROUP BY scheme_code
