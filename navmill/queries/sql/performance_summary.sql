SELECT scheme_code, scheme_name, amc, category, category_sub, category_group_clean, scheme_plan,
    scheme_option, first_date, past.latest_nav_date, past.latest_nav,
    past.latest_nav::DOUBLE / nav_1y_ago - 1 AS return_1y,
    (past.latest_nav::DOUBLE / nav_3y_ago) ** (1 / 3) - 1 AS cagr_3y,
    (past.latest_nav::DOUBLE / nav_5y_ago) ** (1 / 5) - 1 AS cagr_5y,
    (past.latest_nav::DOUBLE / nav_10y_ago) ** (1 / 10) - 1 AS cagr_10y,
    aaum_cr_quarterly_avg, aaum_quarter, is_active, is_stale
FROM lookback_navs past JOIN fund_universe USING (scheme_code)
