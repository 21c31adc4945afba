SELECT scheme_code FROM nav_discontinuities GROUP BY ALL
