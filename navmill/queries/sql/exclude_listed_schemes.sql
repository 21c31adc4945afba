SELECT * FROM investor_analytics ANTI JOIN scheme_blocklist USING (scheme_code)
