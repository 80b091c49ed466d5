SELECT * EXCLUDE (dwh_create_date)
FROM silver_products ANTI JOIN erp_px_cat_g1v2 ON upper(rtrim(cat_id, ' ')) = upper(rtrim(id, ' '))
