SELECT grouping(amc) = 0 AS is_house, amc, category_group_clean, count(*) AS scheme_count,
    avg(COLUMNS('^(return_1y|cagr_[35]y)$')) AS "avg_\1",
    avg(annualized_volatility) AS avg_volatility, avg(maximum_drawdown) AS avg_max_drawdown,
    avg(assets) AS avg_aum_cr, sum(assets) AS total_aum_cr
FROM (SELECT *, aaum_cr_quarterly_avg AS assets FROM fund_analytics)
GROUP BY GROUPING SETS (amc, category_group_clean)
