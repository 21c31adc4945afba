SELECT * EXCLUDE (tier_order) FROM investor_fund_dataset JOIN scheme_age_tiers USING (scheme_code)
