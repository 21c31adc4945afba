SELECT amc, count(*) AS schemes FROM fund_universe GROUP BY ALL ORDER BY schemes DESC, amc LIMIT 20
