SELECT scheme_code, nav_date, previous_nav, nav, round(100 * daily_return, 1) AS pct
FROM fund_daily_returns
WHERE daily_return NOT BETWEEN -0.25 AND 0.25
