SELECT row_number() OVER (ORDER BY cagr_5y DESC, scheme_code) AS position,
    scheme_code, scheme_name, category_group_clean, round(100 * cagr_5y, 2) AS cagr_5y_pct
FROM fund_performance
WHERE cagr_5y IS NOT NULL
QUALIFY position <= 15
