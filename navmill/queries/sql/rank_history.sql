WITH month_ends AS (
    SELECT scheme_code, date_trunc('month', nav_date)::DATE AS month,
        arg_max_null(cagr_3y, nav_date) AS cagr_3y
    FROM rolling_returns
    GROUP BY ALL),
ranked AS (
    SELECT scheme_code, month, category_group_clean, category, cagr_3y,
        count(*) OVER peer_group AS peers,
        rank() OVER (peer_group ORDER BY cagr_3y DESC) AS return_rank_3y
    FROM month_ends JOIN fund_universe USING (scheme_code)
    WHERE cagr_3y IS NOT NULL
    WINDOW peer_group AS (PARTITION BY month, category_group_clean, category))
SELECT now.*, before.return_rank_3y AS previous_rank
FROM ranked now
LEFT JOIN ranked before
    ON before.scheme_code = now.scheme_code AND before.month = now.month - to_months(1)
