SELECT *, findings = 0 AS passed
FROM (
    SELECT 'key_uniqueness' AS check_name, schemes AS checked_rows,
        duplicate_scheme_codes AS findings
    FROM build_model
    UNION ALL
    SELECT 'referential_integrity', total_nav_rows, unmatched_rows FROM build_model
    UNION ALL
    SELECT 'return_hygiene', count(*), count(*) FILTER (nav IS NULL OR nav <= 0)
    FROM fund_daily_returns
    UNION ALL
    SELECT 'nav_continuity', count(*),
        (SELECT count(*) FROM nav_discontinuities ANTI JOIN excluded_schemes USING (scheme_code))
    FROM fund_daily_returns
    UNION ALL
    SELECT 'exclusion_proof', count(*), (SELECT leaked_schemes FROM exclusion_leaks)
    FROM fund_analytics
    UNION ALL
    SELECT 'nesting', count(*), (SELECT count(*) FROM check_nesting) FROM investor_fund_dataset
    UNION ALL
    SELECT 'age_reconciliation', count(*),
        count(*) FILTER ((return_1y IS NULL) <> (fund_age_tier = '<1Y'))
    FROM add_fund_age_tier
)
