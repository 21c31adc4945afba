WITH RECURSIVE passes AS (
    SELECT scheme_code, 0::BIGINT AS pass, list(daily_return) AS kept
    FROM fund_daily_returns
    WHERE daily_return IS NOT NULL
    GROUP BY scheme_code
    UNION ALL
    SELECT scheme_code, pass + 1, inside
    FROM (
        SELECT *, [r FOR r IN kept IF abs(r - mean) <= 5 * deviation] AS inside
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes))
    WHERE len(inside) < len(kept) AND list_min(kept) < list_max(kept))
SELECT scheme_code, max(len(kept)) AS return_observations, min(len(kept)) AS kept_observations,
    max(pass) AS rounds,
    sqrt(252) * list_stddev_samp(arg_min(kept, pass)) AS annualized_volatility,
    sqrt(252) * list_stddev_samp(arg_max(kept, pass)) AS clipped_volatility
FROM passes
GROUP BY scheme_code
