WITH customers AS (
    FROM dim_customers
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
        AND (regexp_matches(customer_number, '^ +[^ ]') OR birthdate < DATE '1924-01-01') IS NOT TRUE
), products AS (
    FROM (FROM dim_products QUALIFY count(*) OVER (PARTITION BY upper(rtrim(product_number, ' '))) = 1)
    ANTI JOIN check_product_id ON product_id IS NOT DISTINCT FROM prd_id
    WHERE product_cost >= 0
        AND len([1 FOR text IN [product_name, category, subcategory, maintenance] IF regexp_matches(text, '^ +[^ ]')]) = 0
)
SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date, sls_ship_dt AS shipping_date,
    sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price,
    CASE WHEN raw.sls_due_dt NOT BETWEEN 19000101 AND 20500101 THEN 'bad_due_date'
        WHEN sls_order_dt > least(sls_ship_dt, sls_due_dt) THEN 'bad_date_order'
        WHEN (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::BIGINT * sls_price) IS NOT TRUE
            THEN 'bad_measures'
        WHEN (upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(product_number, ' ')) FROM dim_products)) IS NOT TRUE
            THEN 'no_product'
        WHEN (sls_cust_id IN (SELECT customer_id FROM dim_customers)) IS NOT TRUE THEN 'no_customer'
        WHEN product_key IS NULL THEN 'held_product' WHEN customer_key IS NULL THEN 'held_customer'
        ELSE 'published' END AS outcome
FROM sales_records
LEFT JOIN products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
LEFT JOIN customers ON sls_cust_id = customer_id
WHERE NOT is_delta
