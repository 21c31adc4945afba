SELECT category_group_clean, count(growth) AS growth_schemes, count(idcw) AS idcw_schemes,
    avg(growth) AS avg_growth_3y_cagr, avg(idcw) AS avg_idcw_3y_cagr
FROM (
    SELECT *, if(scheme_option = 'Growth', cagr_3y, NULL) AS growth,
        if(scheme_option = 'IDCW', cagr_3y, NULL) AS idcw
    FROM active_cagrs)
GROUP BY ALL
