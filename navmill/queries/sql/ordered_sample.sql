SELECT * FROM fund_daily_returns ORDER BY ALL LIMIT 15
