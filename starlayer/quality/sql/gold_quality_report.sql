SELECT *, result_rows = 0 AS passed
FROM (
    SELECT 'customer_key_unique' AS check_name, count(*) AS checked_rows,
        (SELECT count(*) FROM check_customer_surrogate) AS result_rows
    FROM dim_customers
    UNION ALL SELECT 'product_key_unique', count(*), (SELECT count(*) FROM check_product_surrogate) FROM dim_products
    UNION ALL SELECT 'fact_links', count(*), (SELECT count(*) FROM check_fact_links) FROM fact_sales
)
