SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
    sls_order_dt AS order_date, sls_sales AS sales_amount, customer_key
FROM silver_sales LEFT JOIN stable_customer_keys AS keys ON keys.customer_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL AND load_no IS DISTINCT FROM 1
