SELECT later.scheme_code, earlier.nav_date AS previous_date, later.nav_date,
    later.nav_date - earlier.nav_date AS gap_days,
    (SELECT count(*) FROM daily_navs d
     WHERE d.scheme_code = later.scheme_code
       AND d.nav_date > earlier.nav_date AND d.nav_date < later.nav_date) AS unusable_days,
    later.nav::DOUBLE / earlier.nav::DOUBLE - 1 AS gap_return
FROM valid_navs later
ASOF JOIN valid_navs earlier
    ON later.scheme_code = earlier.scheme_code AND later.nav_date > earlier.nav_date
WHERE gap_days > 14
