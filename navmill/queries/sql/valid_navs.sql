SELECT * EXCLUDE (source_rows) FROM daily_navs WHERE nav > 0
