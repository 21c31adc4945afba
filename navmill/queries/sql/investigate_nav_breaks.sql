SELECT scheme_code, count(*) AS suspect_days, max(size) AS max_abs_move
FROM (SELECT scheme_code, abs(daily_return) AS size FROM fund_daily_returns WHERE size > 0.25)
GROUP BY ALL
ORDER BY max_abs_move DESC, scheme_code
LIMIT 30
