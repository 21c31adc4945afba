SELECT move.scheme_code, own.scheme_name, move.nav_date, move.previous_nav, move.nav,
    move.daily_return, break_type, around.*, others.*
FROM (SELECT * FROM fund_daily_returns WHERE abs(daily_return) > 0.25) move
JOIN fund_universe own ON own.scheme_code = move.scheme_code
LEFT JOIN break_bands ON move.nav::DOUBLE / move.previous_nav BETWEEN low AND high,
LATERAL (
    SELECT count(*) AS context_prices,
        CASE bool_or(4 * near.nav::DECIMAL(24, 4) BETWEEN 3 * move.previous_nav::DECIMAL(24, 4)
                AND 5 * move.previous_nav::DECIMAL(24, 4)) FILTER (near.nav_date > near.move_date)
            WHEN true THEN 'reversed' WHEN false THEN 'lasting' ELSE 'unknown' END AS outcome
    FROM break_context near
    WHERE near.scheme_code = move.scheme_code AND near.move_date = move.nav_date
) around,
LATERAL (
    SELECT count(step.daily_return) AS peers, median(step.daily_return) AS peer_median_return
    FROM fund_daily_returns step JOIN fund_universe peer USING (scheme_code)
    WHERE step.nav_date = move.nav_date AND step.scheme_code <> move.scheme_code
        AND peer.category_group_clean IS NOT DISTINCT FROM own.category_group_clean
        AND peer.category IS NOT DISTINCT FROM own.category
) others
