WITH peaks AS (
    SELECT scheme_code, nav_date AS peak_date,
        lead(nav_date) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS recovery_date
    FROM drawdown_series
    WHERE nav = running_peak)
SELECT d.scheme_code, peak_date, first(nav_date ORDER BY nav, nav_date) AS trough_date,
    recovery_date, min(drawdown) AS depth,
    coalesce(recovery_date, max(nav_date)) - peak_date AS duration_days
FROM drawdown_series d ASOF JOIN peaks p ON d.scheme_code = p.scheme_code AND nav_date > peak_date
WHERE nav < running_peak
GROUP BY d.scheme_code, peak_date, recovery_date
