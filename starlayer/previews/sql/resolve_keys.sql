SELECT sales.* EXCLUDE (sls_prd_key, sls_cust_id, dwh_create_date), product_key, customer_key
FROM silver_sales AS sales
LEFT JOIN dim_products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
LEFT JOIN dim_customers ON sls_cust_id = customer_id
