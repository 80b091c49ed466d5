-- The fact rows of a star built afresh from all merged tables, with dimension values in place of surrogate keys.
SELECT sls_ord_num AS order_number, sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
    sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price,
    customer_id, country, marital_status, gender, birthdate, product_number, category, product_cost
FROM merge_sales_delta
LEFT JOIN (FROM customers_under_merged_erp WHERE crm_merged) ON sls_cust_id = customer_id
LEFT JOIN (FROM product_dimensions WHERE merged) ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
