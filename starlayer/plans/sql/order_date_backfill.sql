SELECT sls_ord_num, sls_prd_key, sls_cust_id, coalesce(sls_order_dt, earliest) AS order_date,
    CASE WHEN sls_order_dt IS NOT NULL THEN 'own' WHEN earliest IS NOT NULL THEN 'order' ELSE 'none' END AS date_source
FROM (
    SELECT *, if(sls_ord_num IS NULL, NULL, min(sls_order_dt) OVER (PARTITION BY sls_ord_num)) AS earliest
    FROM silver_sales
)
