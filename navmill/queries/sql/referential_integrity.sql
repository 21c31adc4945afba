SELECT count(*) AS total_nav_rows,
    count(s.scheme_code) AS matched_rows,
    total_nav_rows - matched_rows AS unmatched_rows
FROM nav_history n LEFT JOIN scheme_dimension s ON s.scheme_code = n.scheme_code
