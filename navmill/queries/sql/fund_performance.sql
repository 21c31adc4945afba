SELECT u.* EXCLUDE (isin, isin2, txic_code, aaum_cr_quarterly_avg, aaum_quarter, aaum_quarter_end,
        latest_nav_date, latest_nav),
    t.* EXCLUDE (scheme_code)
FROM fund_universe u LEFT JOIN trailing_returns t USING (scheme_code)
