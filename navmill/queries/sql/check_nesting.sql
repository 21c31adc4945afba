SELECT scheme_code, scheme_name, return_1y, cagr_3y, cagr_5y
FROM investor_fund_dataset
WHERE (return_1y IS NULL) > (cagr_3y IS NULL) OR (cagr_3y IS NULL) > (cagr_5y IS NULL)
