SELECT scheme_code,
    any_value(historical_nav) FILTER (horizon = '1Y') AS nav_1y_ago,
    any_value(historical_nav) FILTER (horizon = '3Y') AS nav_3y_ago,
    any_value(historical_nav) FILTER (horizon = '5Y') AS nav_5y_ago
FROM horizon_navs
GROUP BY ALL
