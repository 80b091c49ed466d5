SELECT stage, view_name, row_count * filled AS row_count, customer_keys * filled AS customer_keys,
    product_keys * filled AS product_keys
FROM (
    SELECT 'dim_customers' AS view_name, count(*) AS row_count, count(*) AS customer_keys, NULL AS product_keys
    FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), NULL, count(*) FROM dim_products
    UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT customer_key), count(DISTINCT product_key) FROM fact_sales
), (VALUES ('empty', 0), ('loaded', 1)) AS stages(stage, filled)
