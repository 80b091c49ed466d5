WITH on_sale AS (FROM silver_products WHERE prd_end_dt IS NULL), mentioned AS (
    SELECT 'customer' AS kind, sls_cust_id::VARCHAR AS missing_key FROM crm_sales_details
    UNION ALL SELECT 'product', upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details
    UNION ALL SELECT 'category', upper(rtrim(cat_id, ' ')) FROM on_sale
), known AS (
    SELECT 'customer' AS kind, cst_id::VARCHAR AS missing_key FROM crm_cust_info
    UNION ALL SELECT 'product', upper(rtrim(prd_key, ' ')) FROM on_sale
    UNION ALL SELECT 'category', upper(rtrim(id, ' ')) FROM erp_px_cat_g1v2
)
SELECT kind, missing_key, count(*) AS referring_rows FROM mentioned ANTI JOIN known USING (kind, missing_key)
GROUP BY ALL
