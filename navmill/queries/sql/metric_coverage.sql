WITH filled AS (
    UNPIVOT (
        SELECT count(*) AS total_rows,
            count(COLUMNS('^(return_1y|cagr_.*|annualized_volatility|maximum_drawdown|nav_.*)$'))
        FROM investor_analytics)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled_count)
SELECT column_name, total_rows, filled_count, total_rows - filled_count AS null_count,
    round(100 * null_count / nullif(total_rows, 0), 1) AS null_pct
FROM filled
