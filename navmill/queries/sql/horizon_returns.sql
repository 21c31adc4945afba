SELECT scheme_code, unnest(['1Y', '3Y', '5Y']) AS horizon,
    unnest([return_1y, cagr_3y, cagr_5y]) AS fund_return
FROM dashboard_dataset
