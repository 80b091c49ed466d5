SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity,
    sls_price AS price
FROM resolve_keys
