SELECT scheme_code, nav_date, nav,
    max(nav) OVER so_far AS running_peak,
    nav::DOUBLE / running_peak - 1 AS drawdown
FROM clean_returns
WINDOW so_far AS (PARTITION BY scheme_code ORDER BY nav_date)
