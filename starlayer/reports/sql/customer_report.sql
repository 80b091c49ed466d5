SELECT customer_key, customer_id, year(age(DATE '2025-01-01', birthdate))::INT AS age,
    count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    coalesce(sum(sales_amount), 0) / nullif(count(DISTINCT order_number), 0) AS average_order_value
FROM dim_customers LEFT JOIN fact_sales USING (customer_key)
GROUP BY customer_key, customer_id, birthdate
