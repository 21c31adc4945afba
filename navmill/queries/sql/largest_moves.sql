SELECT scheme_code,
    row_number() OVER (
        PARTITION BY scheme_code ORDER BY abs(daily_return) DESC, nav_date) AS position,
    nav_date, nav, previous_nav, round(100 * daily_return, 2) AS daily_return_pct
FROM fund_daily_returns
WHERE abs(daily_return) > 0.02
QUALIFY position <= 10
