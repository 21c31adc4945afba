SELECT break_type, count(*) AS events, count(DISTINCT scheme_code) AS schemes
FROM break_bands JOIN nav_discontinuities ON ratio BETWEEN low AND high
GROUP BY ALL
