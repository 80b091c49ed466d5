WITH purchases AS (
    SELECT *, date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INT AS months_since,
    count(DISTINCT sls_cust_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
