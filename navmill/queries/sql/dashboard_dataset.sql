SELECT *
FROM add_fund_age_tier
ANTI JOIN nav_discontinuities USING (scheme_code)
ANTI JOIN scheme_blocklist USING (scheme_code)
