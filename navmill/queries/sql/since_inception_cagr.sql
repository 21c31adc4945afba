SELECT scheme_code, first_nav_date, t.latest_nav_date, cagr_since_inception
FROM scheme_dimension LEFT JOIN trailing_returns t USING (scheme_code)
