SELECT s.*, cagr_3y
FROM scheme_dimension s JOIN trailing_returns USING (scheme_code)
WHERE is_active AND cagr_3y IS NOT NULL
