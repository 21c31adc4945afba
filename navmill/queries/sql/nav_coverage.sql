SELECT category_group_clean, count(DISTINCT scheme_code) AS schemes, count(found) AS nav_records,
    min(nav_date) AS earliest_nav, max(nav_date) AS latest_nav
FROM fund_universe
LEFT JOIN (SELECT scheme_code, nav_date, true AS found FROM load_nav_history) USING (scheme_code)
GROUP BY ALL
