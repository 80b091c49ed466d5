SELECT grouping(country, gender, marital_status)::INT AS rolled_up, country, gender, marital_status,
    count(*) AS fact_rows, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT * REPLACE (upper(country) AS country) FROM sales_with_dimensions)
GROUP BY CUBE (country, gender, marital_status) HAVING fact_rows > 0
