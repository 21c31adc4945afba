SELECT due.scheme_code, years || 'Y' AS horizon, due.latest_nav_date, count(*) AS payments,
    sum(due.latest_nav::DOUBLE / price.nav) AS final_value,
    list(due.latest_nav_date - due.paid_on) AS days_invested
FROM (
    SELECT *, (latest_nav_date - to_months(unnest(range(1, 12 * years + 1))::INT))::DATE AS paid_on
    FROM (SELECT scheme_code, latest_nav_date, latest_nav, unnest([1, 3, 5]) AS years
        FROM lookback_navs)
) due
ASOF JOIN clean_returns price ON price.scheme_code = due.scheme_code AND price.nav_date <= paid_on
GROUP BY due.scheme_code, years, due.latest_nav_date
HAVING payments = 12 * years
