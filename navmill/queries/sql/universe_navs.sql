SELECT * FROM daily_navs SEMI JOIN fund_universe USING (scheme_code)
