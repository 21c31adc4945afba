WITH hand_listed AS (SELECT scheme_code FROM scheme_blocklist WHERE scheme_code IS NOT NULL)
SELECT *, flagged AND in_investor_dataset AND NOT listed AS missed_by_list
FROM (
    SELECT scheme_code,
        scheme_code IN (FROM excluded_schemes) AS flagged,
        scheme_code IN (FROM hand_listed) AS listed,
        scheme_code IN (SELECT scheme_code FROM fund_analytics) AS in_fund_analytics,
        scheme_code IN (SELECT scheme_code FROM investor_fund_dataset) AS in_investor_dataset
    FROM (FROM excluded_schemes UNION FROM hand_listed))
