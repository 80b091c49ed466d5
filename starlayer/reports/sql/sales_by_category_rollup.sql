SELECT (3 - bit_count(grouping(order_year, category, subcategory)))::INT AS depth, order_year, category, subcategory,
    count(*) AS fact_rows, count(DISTINCT order_number) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales_with_dimensions)
GROUP BY ROLLUP (order_year, category, subcategory) HAVING fact_rows > 0
