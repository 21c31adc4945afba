WITH winners AS (
    SELECT scheme_code, nav_date, last(nav ORDER BY received_at, feed_id) AS sent
    FROM stream_ingest_nav_feed
    WHERE reject_reason IS NULL
    GROUP BY ALL)
SELECT scheme_code, nav_date, coalesce(sent, d.nav) AS nav,
    CASE WHEN source_rows IS NULL THEN 'inserted'
         WHEN sent IS NULL OR sent = d.nav THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM daily_navs d FULL JOIN winners USING (scheme_code, nav_date)
