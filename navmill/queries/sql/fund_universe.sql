SELECT scheme_code, scheme_name, amc, scheme_type, category, category_sub, category_group_clean,
    category_group, scheme_plan, scheme_option, isin, isin2, first_date, last_date, is_active,
    is_stale, txic_code, aaum_cr_quarterly_avg, aaum_quarter, aaum_quarter_end, latest_nav_date,
    latest_nav
FROM scheme_dimension
WHERE is_active AND scheme_plan = 'Direct' AND scheme_option = 'Growth'
