SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT sls_cust_id AS customer_id, (DATE '2025-01-01' - max(sls_order_dt))::INT AS recency_days,
        count(DISTINCT sls_ord_num) AS frequency, coalesce(sum(sls_sales), 0)::BIGINT AS monetary
    FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt <= DATE '2025-01-01' GROUP BY ALL
)
