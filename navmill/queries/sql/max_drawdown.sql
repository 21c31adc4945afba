SELECT scheme_code, min(drawdown) AS maximum_drawdown FROM drawdown_series GROUP BY ALL
