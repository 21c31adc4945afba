SELECT category_group_clean, now.month, count(*) AS schemes,
    avg(now.ending_nav::DOUBLE / before.ending_nav - 1) AS mean_return,
    100 * product(1 + mean_return) OVER (
        PARTITION BY category_group_clean ORDER BY now.month) AS index_level
FROM fund_monthly_returns now
JOIN fund_universe USING (scheme_code)
JOIN fund_monthly_returns before
    ON before.scheme_code = now.scheme_code AND before.month = now.month - to_months(1)
GROUP BY category_group_clean, now.month
