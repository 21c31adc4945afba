SELECT fund_age_tier, count(*) AS schemes FROM scheme_age_tiers GROUP BY ALL
