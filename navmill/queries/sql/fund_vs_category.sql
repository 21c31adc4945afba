SELECT scheme_code, horizon, category_group_clean, fund_return,
    avg(fund_return) OVER peers AS category_return,
    count(fund_return) OVER peers AS category_schemes
FROM horizon_returns JOIN fund_universe USING (scheme_code)
WINDOW peers AS (PARTITION BY horizon, category_group_clean)
