SELECT received_date, amc, count(*) AS messages, count(reject_reason) AS rejected,
    count(*) FILTER (usable AND nav_date < received_date) AS late,
    count(*) FILTER (usable AND s.scheme_code IS NULL) AS unmatched,
    count(DISTINCT m.scheme_code) FILTER (usable) AS schemes
FROM (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_date,
        reject_reason IS NULL AS usable
    FROM stream_ingest_nav_feed) m
LEFT JOIN scheme_dimension s ON s.scheme_code = m.scheme_code
GROUP BY received_date, amc
