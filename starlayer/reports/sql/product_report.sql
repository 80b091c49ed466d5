SELECT *, sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY category), 0) AS category_share
FROM (
    SELECT product_key, product_number, category, count(DISTINCT order_number) AS order_count,
        count(DISTINCT customer_key) AS customer_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
        coalesce(sum(sales_amount - quantity::BIGINT * product_cost), 0)::BIGINT AS margin,
        max(order_date) AS last_order_date
    FROM dim_products LEFT JOIN fact_sales USING (product_key) GROUP BY ALL
)
