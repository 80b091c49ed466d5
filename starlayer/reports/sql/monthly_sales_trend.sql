WITH months AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(DISTINCT sls_ord_num) AS order_count,
        count(DISTINCT sls_cust_id) AS customer_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(sales_amount) OVER (PARTITION BY year(order_month) ORDER BY order_month))::BIGINT AS year_to_date,
    (SELECT sales_amount FROM months WHERE order_month = m.order_month - INTERVAL 1 MONTH) AS previous_month_amount,
    (SELECT sales_amount FROM months WHERE order_month = m.order_month - INTERVAL 1 YEAR) AS previous_year_amount
FROM months AS m
