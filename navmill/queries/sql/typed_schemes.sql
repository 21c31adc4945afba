SELECT
    scheme_code,
    nullif(isin, '') AS isin,
    nullif(isin2, '') AS isin2,
    nullif(scheme_name, '') AS scheme_name,
    nullif(amc, '') AS amc,
    nullif(scheme_type, '') AS scheme_type,
    nullif(category, '') AS category,
    nullif(category_sub, '') AS category_sub,
    nullif(category_group_clean, '') AS category_group_clean,
    nullif(category_group, '') AS category_group,
    nullif(scheme_plan, '') AS scheme_plan,
    nullif(scheme_option, '') AS scheme_option,
    CASE WHEN regexp_full_match(trim(first_date, ' '), '\d{4}-\d\d-\d\d')
         THEN try_cast(trim(first_date, ' ') AS DATE) END AS first_date,
    CASE WHEN regexp_full_match(trim(last_date, ' '), '\d{4}-\d\d-\d\d')
         THEN try_cast(trim(last_date, ' ') AS DATE) END AS last_date,
    is_active,
    is_stale,
    nullif(txic_code, '') AS txic_code,
    CASE WHEN regexp_full_match(
             trim(aaum_cr_quarterly_avg, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(aaum_cr_quarterly_avg AS DOUBLE))
         THEN try_cast(aaum_cr_quarterly_avg AS DOUBLE) END AS aaum_cr_quarterly_avg,
    nullif(aaum_quarter, '') AS aaum_quarter,
    CASE WHEN regexp_full_match(trim(aaum_quarter_end, ' '), '\d{4}-\d\d-\d\d')
         THEN try_cast(trim(aaum_quarter_end, ' ') AS DATE) END AS aaum_quarter_end,
    CASE WHEN regexp_full_match(trim(nav_date, ' '), '\d{4}-\d\d-\d\d')
         THEN try_cast(trim(nav_date, ' ') AS DATE) END AS latest_nav_date,
    CASE WHEN regexp_full_match(trim(nav, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(nav AS DOUBLE))
         THEN try_cast(nav AS DOUBLE) END AS latest_nav
FROM scheme_master
