FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_id::VARCHAR AS row_id, cst_key AS value
    FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_id::VARCHAR, prd_nm FROM crm_prd_info
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', id, cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', id, subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', id, maintenance FROM erp_px_cat_g1v2
)
WHERE regexp_matches(value, '^ +[^ ]')
