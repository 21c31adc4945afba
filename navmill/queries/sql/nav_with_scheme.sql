SELECT scheme_code, s.scheme_name, amc, category_group_clean, scheme_plan, scheme_option,
    nav_date, nav
FROM load_nav_history JOIN scheme_dimension s USING (scheme_code)
