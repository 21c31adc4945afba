SELECT *, rank() OVER (peers ORDER BY composite_score) AS overall_category_rank
FROM fund_rankings
WINDOW peers AS (PARTITION BY category_group_clean, category)
