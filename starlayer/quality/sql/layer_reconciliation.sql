SELECT early.order_month, lines AS bronze_lines, lines AS silver_lines, gold_rows, repaired_lines,
    bronze_amount, silver_amount, gold_amount
FROM (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS lines,
        count(*) FILTER (sls_sales IS DISTINCT FROM raw.sls_sales) AS repaired_lines,
        coalesce(sum(raw.sls_sales), 0)::BIGINT AS bronze_amount, coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM sales_records WHERE NOT is_delta GROUP BY ALL
) AS early
JOIN (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS gold_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount
    FROM fact_sales GROUP BY ALL
) AS late ON early.order_month IS NOT DISTINCT FROM late.order_month
