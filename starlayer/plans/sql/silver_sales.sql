SELECT COLUMNS('^sls_'), TIMESTAMP '2025-01-01' AS dwh_create_date FROM sales_records WHERE NOT is_delta
