WITH histories AS (
    SELECT scheme_code, count(*) AS days, min(nav_date) AS opened, max(nav_date) AS closed
    FROM daily_navs
    GROUP BY ALL)
SELECT * FROM (
    SELECT scheme_code,
        unnest(CASE
            WHEN s.scheme_code IS NULL THEN ['not_in_master']
            WHEN days IS NULL THEN ['no_history']
            ELSE [
                if(first_date = opened, NULL, 'first_date'),
                if(last_date = closed, NULL, 'last_date'),
                if(is_active = (DATE '2026-09-05' - closed <= 45), NULL, 'is_active'),
                if(is_stale = (days <= 2), NULL, 'is_stale')]
        END) AS issue,
        coalesce(days, 0) AS history_days,
        opened AS history_first_date,
        closed AS history_last_date
    FROM scheme_dimension s FULL JOIN histories USING (scheme_code))
WHERE issue IS NOT NULL
