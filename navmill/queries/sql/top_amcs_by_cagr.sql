SELECT row_number() OVER (ORDER BY median_3y_cagr DESC, amc) AS position, amc, active_schemes,
    round(100 * median_3y_cagr, 2) AS median_3y_cagr_pct,
    round(100 * average_3y_cagr, 2) AS average_3y_cagr_pct,
    round(100 * average_volatility, 2) AS average_volatility_pct,
    round(100 * average_maximum_drawdown, 2) AS average_drawdown_pct
FROM amc_analytics
WHERE active_schemes > 0
QUALIFY position <= 20
