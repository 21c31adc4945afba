SELECT category_group_clean, category, category_sub,
    count(direct) AS direct_schemes, count(regular) AS regular_schemes,
    avg(direct) AS avg_direct_3y_cagr, avg(regular) AS avg_regular_3y_cagr,
    median(direct) AS median_direct_3y_cagr, median(regular) AS median_regular_3y_cagr
FROM (
    SELECT *, if(scheme_plan = 'Direct', cagr_3y, NULL) AS direct,
        if(scheme_plan = 'Regular', cagr_3y, NULL) AS regular
    FROM active_cagrs)
GROUP BY ALL
