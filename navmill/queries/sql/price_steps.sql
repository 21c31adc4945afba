SELECT *,
    lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS previous_nav,
    nav::DOUBLE / previous_nav::DOUBLE AS ratio
FROM valid_navs
