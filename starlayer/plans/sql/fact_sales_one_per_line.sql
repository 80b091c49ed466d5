SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity,
    sls_price AS price, coalesce(p.matches, 0) AS product_matches, coalesce(c.matches, 0) AS customer_matches
FROM silver_sales
LEFT JOIN (
    SELECT upper(rtrim(product_number, ' ')) AS number, min(product_key) AS product_key, count(*) AS matches
    FROM dim_products GROUP BY ALL
) AS p ON number = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN (
    SELECT customer_id, min(customer_key) AS customer_key, count(*) AS matches FROM dim_customers GROUP BY ALL
) AS c ON customer_id = sls_cust_id
