SELECT scheme_code, nav_date, previous_nav, nav, ratio
FROM price_steps
SEMI JOIN fund_universe USING (scheme_code)
SEMI JOIN break_bands ON ratio BETWEEN low AND high
