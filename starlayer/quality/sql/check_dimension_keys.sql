SELECT key_column, key_value, count(*) AS duplicate_count
FROM (
    SELECT 'customer_key' AS key_column, customer_key::VARCHAR AS key_value FROM dim_customers
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR FROM dim_customers
    UNION ALL SELECT 'product_key', product_key::VARCHAR FROM dim_products
    UNION ALL SELECT 'product_number', upper(rtrim(product_number, ' ')) FROM dim_products
)
GROUP BY ALL HAVING duplicate_count > 1
