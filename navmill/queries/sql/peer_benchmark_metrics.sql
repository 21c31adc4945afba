SELECT scheme_code, category_group_clean, category, count(*) AS months,
    CASE WHEN stddev_samp(typical) >= 1e-9 THEN covar_samp(step, typical) / var_samp(typical) END
        AS beta,
    12 * (avg(step) - beta * avg(typical)) AS alpha,
    stddev_samp(step - typical) * sqrt(12) AS tracking_error
FROM (
    SELECT own.*, median(peer.step) AS typical
    FROM monthly_steps own
    JOIN monthly_steps peer ON peer.month = own.month AND peer.scheme_code <> own.scheme_code
        AND peer.category_group_clean IS NOT DISTINCT FROM own.category_group_clean
        AND peer.category IS NOT DISTINCT FROM own.category
    GROUP BY ALL
)
GROUP BY scheme_code, category_group_clean, category
HAVING months >= 12
