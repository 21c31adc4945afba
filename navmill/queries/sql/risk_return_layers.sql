WITH RECURSIVE funds AS MATERIALIZED (
    SELECT scheme_code, category_group_clean, category, cagr_3y, annualized_volatility
    FROM fund_analytics
    WHERE cagr_3y IS NOT NULL AND annualized_volatility IS NOT NULL),
chains AS (
    SELECT *, 1::BIGINT AS length FROM funds
    UNION
    SELECT beaten.*, length + 1
    FROM chains better
    JOIN funds beaten
        ON beaten.category_group_clean IS NOT DISTINCT FROM better.category_group_clean
        AND beaten.category IS NOT DISTINCT FROM better.category
        AND beaten.cagr_3y <= better.cagr_3y
        AND beaten.annualized_volatility >= better.annualized_volatility
    WHERE beaten.cagr_3y < better.cagr_3y
        OR beaten.annualized_volatility > better.annualized_volatility)
SELECT * EXCLUDE (length), max(length) AS layer FROM chains GROUP BY ALL
