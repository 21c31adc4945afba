WITH targets AS (
    SELECT *, (nav_date - to_years(years))::DATE AS target
    FROM (SELECT scheme_code, nav_date, nav, unnest([1, 3, 5]) AS years FROM clean_returns)),
rates AS (
    SELECT t.*, (t.nav::DOUBLE / past.nav) ** (1 / years) - 1 AS rate
    FROM targets t
    ASOF LEFT JOIN clean_returns past
        ON t.scheme_code = past.scheme_code AND target >= past.nav_date)
SELECT scheme_code, nav_date, nav,
    max(rate) FILTER (years = 1) AS return_1y,
    max(rate) FILTER (years = 3) AS cagr_3y,
    max(rate) FILTER (years = 5) AS cagr_5y
FROM rates
GROUP BY ALL
