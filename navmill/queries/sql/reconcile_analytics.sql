SELECT * FROM (
    SELECT scheme_code,
        unnest(['return_1y', 'cagr_3y', 'cagr_5y', 'annualized_volatility', 'maximum_drawdown'])
            AS metric,
        unnest([c.return_1y, c.cagr_3y, c.cagr_5y, c.annualized_volatility, c.maximum_drawdown])
            AS clean_value,
        unnest([i.return_1y, i.cagr_3y, i.cagr_5y, i.annualized_volatility, i.maximum_drawdown])
            AS investor_value,
        if(scheme_code IN (FROM excluded_schemes), 'excluded', 'price_rules') AS reason
    FROM investor_analytics i LEFT JOIN fund_analytics c USING (scheme_code))
WHERE (clean_value IS NULL) <> (investor_value IS NULL) OR abs(clean_value - investor_value) > 1e-9
