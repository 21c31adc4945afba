SELECT *
FROM typed_schemes
WHERE scheme_code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY scheme_code
    ORDER BY last_date DESC, isin DESC, isin2 DESC, scheme_name DESC, amc DESC, scheme_type DESC,
        category DESC, category_sub DESC, category_group_clean DESC, category_group DESC,
        scheme_plan DESC, scheme_option DESC, first_date DESC, is_active DESC, is_stale DESC,
        txic_code DESC, aaum_cr_quarterly_avg DESC, aaum_quarter DESC, aaum_quarter_end DESC,
        latest_nav_date DESC, latest_nav DESC)
