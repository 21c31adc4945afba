SELECT * EXCLUDE (is_house, amc) FROM clean_summaries WHERE NOT is_house
