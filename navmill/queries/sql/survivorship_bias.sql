WITH broken AS (SELECT scheme_code FROM price_steps JOIN break_bands ON ratio BETWEEN low AND high),
yearly AS (
    SELECT scheme_code, year(nav_date) AS year,
        arg_max(nav, nav_date)::DOUBLE / arg_min(nav, nav_date) - 1 AS gain
    FROM valid_navs ANTI JOIN broken USING (scheme_code)
    GROUP BY ALL)
SELECT category_group_clean, year, count(*) AS schemes,
    count(*) FILTER (is_active) AS surviving_schemes,
    avg(gain) AS avg_return_all, avg(gain) FILTER (is_active) AS avg_return_survivors
FROM yearly JOIN scheme_dimension USING (scheme_code)
WHERE scheme_plan = 'Direct' AND scheme_option = 'Growth'
GROUP BY ALL
