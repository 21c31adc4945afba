SELECT * FROM fund_daily_returns ANTI JOIN nav_discontinuities USING (scheme_code)
