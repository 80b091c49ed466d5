SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date,
    max(sls_ship_dt) AS last_shipping_date, count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    count(DISTINCT sls_cust_id) > 1 OR count(DISTINCT sls_order_dt) > 1 AS conflicting
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY ALL
