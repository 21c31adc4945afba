SELECT *,
    rank() OVER (peers ORDER BY cagr_3y DESC) AS return_rank_3y,
    rank() OVER (peers ORDER BY cagr_5y DESC) AS return_rank_5y,
    rank() OVER (peers ORDER BY annualized_volatility) AS volatility_rank,
    rank() OVER (peers ORDER BY maximum_drawdown DESC) AS drawdown_rank,
    rank() OVER (peers ORDER BY return_volatility_ratio DESC) AS risk_adjusted_rank,
    return_rank_3y + return_rank_5y + volatility_rank + drawdown_rank AS composite_score
FROM investor_analytics
WINDOW peers AS (PARTITION BY category_group_clean, category)
