SELECT scheme_code,
    coalesce(1 + (age >= 365)::INT + (age >= 1095)::INT + (age >= 1825)::INT, 4)::BIGINT
        AS tier_order,
    ['<1Y', '1-3Y', '3-5Y', '5Y+'][tier_order] AS fund_age_tier
FROM (SELECT scheme_code, DATE '2026-09-05' - first_date AS age FROM fund_universe)
