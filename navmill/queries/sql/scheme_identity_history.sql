SELECT scheme_code, attribute, value, min(nav_date) AS valid_from,
    lead(min(nav_date)) OVER (PARTITION BY scheme_code, attribute ORDER BY min(nav_date))
        AS valid_to,
    max(nav_date) AS last_seen, count(*) AS days_seen
FROM (
    SELECT *, row_number() OVER (PARTITION BY scheme_code, attribute ORDER BY nav_date)
        - row_number() OVER (PARTITION BY scheme_code, attribute, value ORDER BY nav_date) AS run
    FROM (
        SELECT scheme_code, nav_date, max(nullif(trim(scheme_name, ' '), '')) AS scheme_name,
            max(upper(trim(isin, ' '))) FILTER (trim(isin, ' ') SIMILAR TO '[A-Za-z0-9]{12}')
                AS isin
        FROM load_nav_history
        WHERE scheme_code IS NOT NULL AND nav_date IS NOT NULL
        GROUP BY scheme_code, nav_date
    ) UNPIVOT (value FOR attribute IN (scheme_name, isin))
)
GROUP BY scheme_code, attribute, value, run
