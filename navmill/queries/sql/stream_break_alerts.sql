SELECT scheme_code, nav_date, s.previous_nav, s.nav, s.ratio, break_type,
    known.ratio IS NULL AS is_new
FROM merged_price_steps s
JOIN break_bands ON s.ratio BETWEEN low AND high
LEFT JOIN nav_discontinuities known USING (scheme_code, nav_date)
