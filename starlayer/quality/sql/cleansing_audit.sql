WITH audited(table_name, names) AS (VALUES
    ('crm_cust_info', ['cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr']),
    ('crm_prd_info', ['prd_cost', 'prd_line', 'prd_end_dt']),
    ('crm_sales_details', ['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_price']),
    ('erp_cust_az12', ['cid', 'bdate', 'gen']),
    ('erp_loc_a101', ['cid', 'cntry'])
), compared(table_name, olds, news) AS (
    SELECT 'crm_cust_info', [raw.cst_firstname, raw.cst_lastname, raw.cst_marital_status, raw.cst_gndr],
        [cst_firstname, cst_lastname, cst_marital_status, cst_gndr]
    FROM winning_records WHERE NOT is_delta
    UNION ALL
    SELECT 'crm_prd_info', [raw.prd_cost::VARCHAR, raw.prd_line, raw.prd_end_dt::DATE::VARCHAR],
        [prd_cost::VARCHAR, prd_line, prd_end_dt::VARCHAR]
    FROM product_histories WHERE NOT merged
    UNION ALL
    SELECT 'crm_sales_details',
        [raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt, raw.sls_sales, raw.sls_price]::VARCHAR[],
        [strftime(sls_order_dt, '%Y%m%d'), strftime(sls_ship_dt, '%Y%m%d'), strftime(sls_due_dt, '%Y%m%d'),
         sls_sales::VARCHAR, sls_price::VARCHAR]
    FROM sales_records WHERE NOT is_delta
    UNION ALL
    SELECT 'erp_cust_az12', [a.cid, a.bdate::VARCHAR, a.gen], [b.cid, b.bdate::VARCHAR, b.gen]
    FROM erp_cust_az12 AS a POSITIONAL JOIN silver_demographics AS b
    UNION ALL
    SELECT 'erp_loc_a101', [a.cid, a.cntry], [b.cid, b.cntry]
    FROM erp_loc_a101 AS a POSITIONAL JOIN silver_locations AS b
)
SELECT table_name, names[place] AS column_name,
    count(olds) FILTER (olds[place] IS NOT DISTINCT FROM news[place]) AS kept,
    count(olds) FILTER (olds[place] <> news[place]) AS changed,
    count(olds) FILTER (olds[place] IS NULL AND news[place] IS NOT NULL) AS filled,
    count(olds) FILTER (olds[place] IS NOT NULL AND news[place] IS NULL) AS nulled
FROM (SELECT *, generate_subscripts(names, 1) AS place FROM audited) LEFT JOIN compared USING (table_name)
GROUP BY ALL
