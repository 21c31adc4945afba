SELECT row_number() OVER (ORDER BY cagr_3y DESC, scheme_code) AS position,
    scheme_code, scheme_name, amc, category_group_clean, return_1y, cagr_3y, cagr_5y,
    annualized_volatility, maximum_drawdown, aaum_cr_quarterly_avg
FROM fund_analytics
QUALIFY position <= 20 AND cagr_3y IS NOT NULL
