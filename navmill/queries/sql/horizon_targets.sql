SELECT scheme_code, latest_nav_date, years || 'Y' AS horizon,
    (latest_nav_date - to_years(years))::DATE AS target_date
FROM (SELECT *, unnest([1, 3, 5]) AS years FROM latest_navs)
