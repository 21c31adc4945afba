SELECT scheme_code, scheme_name, amc, nav_date AS latest_nav_date, nav AS latest_nav,
    received_at, feed_id
FROM stream_ingest_nav_feed LEFT JOIN scheme_dimension USING (scheme_code)
WHERE reject_reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY scheme_code ORDER BY nav_date DESC, received_at DESC, feed_id DESC)
