SELECT * EXCLUDE (is_delta, raw) REPLACE (raw.sls_sales AS sls_sales, raw.sls_price AS sls_price)
FROM sales_records WHERE NOT is_delta
