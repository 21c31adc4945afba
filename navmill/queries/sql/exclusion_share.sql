SELECT broken_schemes, schemes, broken_share FROM series_summary WHERE stage = 'all'
