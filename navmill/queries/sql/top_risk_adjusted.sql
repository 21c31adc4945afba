SELECT row_number() OVER (ORDER BY return_volatility_ratio DESC, scheme_code) AS position,
    scheme_code, scheme_name, amc, category_group_clean, cagr_3y, annualized_volatility,
    return_volatility_ratio
FROM dashboard_dataset
QUALIFY position <= 20 AND return_volatility_ratio IS NOT NULL
