SELECT raw.prd_id, raw.prd_key, raw.prd_nm, raw.prd_cost, prd_line, raw.prd_start_dt, raw.prd_end_dt
FROM product_histories WHERE NOT merged
