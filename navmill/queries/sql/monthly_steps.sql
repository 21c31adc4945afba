SELECT now.scheme_code, category_group_clean, category, now.month,
    now.ending_nav::DOUBLE / before.ending_nav - 1 AS step
FROM fund_monthly_returns now
JOIN fund_universe USING (scheme_code)
JOIN fund_monthly_returns before
    ON before.scheme_code = now.scheme_code AND before.month = now.month - to_months(1)
