SELECT COLUMNS('^cst_'), TIMESTAMP '2025-01-01' AS dwh_create_date FROM winning_records WHERE NOT is_delta
