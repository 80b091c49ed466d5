SELECT * EXCLUDE (merged, raw), TIMESTAMP '2025-01-01' AS dwh_create_date FROM product_histories WHERE NOT merged
