SELECT 'nav_master' AS table_name, count(*) AS row_count FROM nav_history
UNION ALL SELECT 'scheme_master', count(*) FROM scheme_master
UNION ALL SELECT 'fund_universe', count(*) FROM fund_universe
UNION ALL SELECT 'fund_daily_returns', count(*) FROM fund_daily_returns
UNION ALL SELECT 'nav_discontinuities', count(*) FROM nav_discontinuities
UNION ALL SELECT 'excluded_schemes', count(*) FROM excluded_schemes
UNION ALL SELECT 'fund_analytics', count(*) FROM fund_analytics
UNION ALL SELECT 'fund_annual_returns', count(*) FROM fund_annual_returns
UNION ALL SELECT 'fund_monthly_returns', count(*) FROM fund_monthly_returns
UNION ALL SELECT 'fund_category_summary', count(*) FROM fund_category_summary
UNION ALL SELECT 'fund_amc_summary', count(*) FROM fund_amc_summary
UNION ALL SELECT 'fund_performance', count(*) FROM fund_performance
UNION ALL SELECT 'fund_risk', count(*) FROM fund_risk
UNION ALL SELECT 'investor_analytics', count(*) FROM investor_analytics
UNION ALL SELECT 'fund_rankings', count(*) FROM fund_rankings
UNION ALL SELECT 'investor_fund_dataset', count(*) FROM investor_fund_dataset
UNION ALL SELECT 'amc_analytics', count(*) FROM amc_analytics
UNION ALL SELECT 'direct_regular_comparison', count(*) FROM direct_regular_comparison
UNION ALL SELECT 'growth_idcw_comparison', count(*) FROM growth_idcw_comparison
