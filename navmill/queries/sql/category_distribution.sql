SELECT category_group_clean, count(*) AS schemes, count(*) FILTER (is_active) AS active_schemes,
    round(100 * avg(cagr_3y), 2) AS average_3y_cagr_pct,
    round(100 * median(cagr_3y), 2) AS median_3y_cagr_pct,
    round(100 * avg(annualized_volatility), 2) AS average_volatility_pct
FROM investor_analytics
GROUP BY ALL
