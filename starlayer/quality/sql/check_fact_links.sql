FROM fact_sales
LEFT JOIN (SELECT * RENAME (customer_key AS dim_customer_key) FROM dim_customers) ON dim_customer_key = customer_key
LEFT JOIN (SELECT * RENAME (product_key AS dim_product_key) FROM dim_products) ON dim_product_key = product_key
WHERE dim_customer_key IS NULL OR dim_product_key IS NULL
