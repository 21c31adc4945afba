SELECT count(*) AS leaked_schemes FROM fund_analytics SEMI JOIN excluded_schemes USING (scheme_code)
