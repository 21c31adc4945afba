SELECT fund_age_tier, tier_order, count(*) AS schemes,
    count(*) - count(return_1y) AS missing_return_1y,
    count(*) - count(cagr_3y) AS missing_cagr_3y,
    count(*) - count(cagr_5y) AS missing_cagr_5y,
    (SELECT count(*) FROM fund_performance WHERE return_1y IS NULL)
        - (SELECT count(*) FROM scheme_age_tiers WHERE tier_order = 1) AS reconciliation_gap
FROM fund_performance JOIN scheme_age_tiers USING (scheme_code)
GROUP BY fund_age_tier, tier_order
