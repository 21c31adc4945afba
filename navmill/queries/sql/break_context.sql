SELECT scheme_code, move.nav_date AS move_date, near.nav_date, near.nav
FROM large_moves move JOIN fund_daily_returns near USING (scheme_code)
WHERE abs(near.nav_date - move.nav_date) <= 3
