WITH matched AS (
    SELECT upper(rtrim(product_number, ' ')) AS product_number, customer_id, sales_amount, product_matches,
        customer_matches
    FROM fact_sales_one_per_line LEFT JOIN dim_products USING (product_key) LEFT JOIN dim_customers USING (customer_key)
), blamed AS (
    SELECT 'product_number' AS key_column, product_number AS key_value, product_matches AS dimension_rows,
        sales_amount, product_matches - 1 AS surplus
    FROM matched
    UNION ALL
    SELECT 'customer_id', customer_id::VARCHAR, customer_matches, sales_amount,
        greatest(product_matches, 1) * (customer_matches - 1)
    FROM matched
)
SELECT key_column, key_value, dimension_rows, count(*) AS sales_lines, sum(surplus)::BIGINT AS surplus_rows,
    coalesce(sum(surplus * sales_amount), 0)::BIGINT AS surplus_amount
FROM blamed WHERE dimension_rows > 1 GROUP BY ALL
