SELECT country, order_month, count(*) AS fact_rows, count(*) FILTER (late) AS late_rows, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_days
FROM (
    SELECT upper(country) AS country, date_trunc('month', order_date)::DATE AS order_month,
        (shipping_date - order_date)::INT AS days, shipping_date > due_date AS late
    FROM sales_with_dimensions WHERE shipping_date >= order_date AND due_date IS NOT NULL
)
GROUP BY country, order_month
