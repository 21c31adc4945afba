SELECT scheme_code, nav_date, nav
FROM fund_daily_returns JOIN top_funds_5y USING (scheme_code)
WHERE position = 1 AND (nav_date BETWEEN '2021-08-25' AND '2021-09-10' OR nav_date >= '2026-08-25')
