SELECT * EXCLUDE (is_house, category_group_clean, avg_aum_cr) FROM clean_summaries WHERE is_house
