WITH falls AS (
    SELECT scheme_code, min(nav::DOUBLE / peak - 1) AS deepest
    FROM (SELECT *, max(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS peak
          FROM universe_navs)
    WHERE peak > 0
    GROUP BY ALL)
SELECT scheme_code, count(daily_return) AS return_observations,
    sqrt(252) * stddev_samp(daily_return ORDER BY nav_date) AS annualized_volatility,
    any_value(deepest) AS maximum_drawdown
FROM fund_daily_returns JOIN falls USING (scheme_code)
GROUP BY ALL
HAVING return_observations > 0
