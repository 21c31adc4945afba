SELECT *,
    cagr_3y / nullif(annualized_volatility, 0) AS return_volatility_ratio,
    cagr_3y / nullif(abs(maximum_drawdown), 0) AS return_drawdown_ratio
FROM fund_performance LEFT JOIN fund_risk USING (scheme_code)
