SELECT sls_order_dt AS order_date, upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM silver_sales GROUP BY ALL
