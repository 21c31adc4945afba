SELECT *,
    lag(nav) OVER so_far AS previous_nav,
    nav::DOUBLE / previous_nav AS ratio,
    max(nav) OVER so_far AS peak,
    max(nav_date) OVER (PARTITION BY scheme_code) AS latest_nav_date
FROM upsert_nav_feed SEMI JOIN fund_universe USING (scheme_code)
WHERE nav > 0
WINDOW so_far AS (PARTITION BY scheme_code ORDER BY nav_date)
