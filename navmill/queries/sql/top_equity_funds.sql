SELECT row_number() OVER (ORDER BY cagr_3y DESC, scheme_code) AS position,
    scheme_code, overall_category_rank, scheme_name, amc, category, scheme_plan, scheme_option,
    round(100 * cagr_3y, 2) AS cagr_3y_pct,
    round(100 * cagr_5y, 2) AS cagr_5y_pct,
    round(100 * annualized_volatility, 2) AS volatility_pct,
    round(100 * maximum_drawdown, 2) AS max_drawdown_pct,
    return_rank_3y, risk_adjusted_rank
FROM investor_fund_dataset
WHERE category_group_clean = 'Equity Scheme'
QUALIFY position <= 20 AND cagr_3y IS NOT NULL
