SELECT replace(cid, '-', '') AS cid, cntry, TIMESTAMP '2025-01-01' AS dwh_create_date FROM standardize_values
