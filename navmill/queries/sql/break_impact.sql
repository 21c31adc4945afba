SELECT category_group_clean, count(*) AS schemes, count(*) FILTER (broken) AS broken_schemes,
    avg(cagr_5y) AS avg_cagr_5y_all,
    avg(cagr_5y) FILTER (NOT broken) AS avg_cagr_5y_clean,
    avg(annualized_volatility) AS avg_volatility_all,
    avg(annualized_volatility) FILTER (NOT broken) AS avg_volatility_clean,
    avg(maximum_drawdown) AS avg_drawdown_all,
    avg(maximum_drawdown) FILTER (NOT broken) AS avg_drawdown_clean
FROM (SELECT *, scheme_code IN (FROM excluded_schemes) AS broken FROM investor_analytics)
GROUP BY ALL
