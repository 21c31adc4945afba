SELECT * EXCLUDE (ratio), ratio - 1 AS daily_return
FROM price_steps SEMI JOIN fund_universe USING (scheme_code)
