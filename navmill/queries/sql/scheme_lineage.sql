WITH RECURSIVE mentions AS (
    SELECT scheme_code, isin FROM nav_history
    UNION SELECT scheme_code, unnest([isin, isin2]) FROM scheme_master),
identifiers AS (
    SELECT scheme_code, upper(trim(isin, ' ')) AS id
    FROM mentions
    WHERE scheme_code IS NOT NULL AND regexp_full_match(trim(isin, ' '), '[A-Za-z0-9]{12}')),
reachable(scheme_code, other) AS (
    SELECT scheme_code, scheme_code FROM mentions WHERE scheme_code IS NOT NULL
    UNION
    SELECT r.scheme_code, b.scheme_code
    FROM reachable r JOIN identifiers a ON a.scheme_code = r.other JOIN identifiers b USING (id))
SELECT scheme_code, min(other) AS lineage_id, count(DISTINCT other) AS lineage_size
FROM reachable
GROUP BY ALL
