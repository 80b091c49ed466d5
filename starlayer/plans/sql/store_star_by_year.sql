SELECT year(order_date)::INT AS order_year, count(*) AS fact_rows, count(product_key + customer_key) AS linked_rows,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM fact_sales GROUP BY ALL
