WITH scaled AS (
    SELECT scheme_code, [
        coalesce(cagr_3y / nullif(stddev_samp(cagr_3y) OVER (), 0), 0),
        coalesce(annualized_volatility / nullif(stddev_samp(annualized_volatility) OVER (), 0), 0),
        coalesce(maximum_drawdown / nullif(stddev_samp(maximum_drawdown) OVER (), 0), 0)] AS point
    FROM fund_analytics
    WHERE cagr_3y IS NOT NULL AND annualized_volatility IS NOT NULL)
SELECT scheme_code,
    row_number() OVER (PARTITION BY scheme_code ORDER BY distance, similar_scheme_code) AS position,
    similar_scheme_code, distance
FROM (
    SELECT fund.scheme_code, other.scheme_code AS similar_scheme_code,
        list_distance(fund.point, other.point) AS distance
    FROM scaled fund JOIN scaled other ON fund.scheme_code <> other.scheme_code)
QUALIFY position <= 5
