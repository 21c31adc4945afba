SELECT *
FROM performance_summary
LEFT JOIN risk_metrics USING (scheme_code)
JOIN max_drawdown USING (scheme_code)
