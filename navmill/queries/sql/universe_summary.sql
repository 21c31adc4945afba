SELECT count(*) AS schemes, count(DISTINCT amc) AS amcs FROM fund_universe
