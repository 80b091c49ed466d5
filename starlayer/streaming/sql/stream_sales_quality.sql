SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS line_count,
    count(*) FILTER (due) AS bad_due_date, count(*) FILTER (dates) AS bad_date_order,
    count(*) FILTER (amounts) AS bad_measures, count(*) FILTER (due OR dates OR amounts) AS offending_lines
FROM (
    SELECT sls_order_dt, raw.sls_due_dt NOT BETWEEN 19000101 AND 20500101 AS due,
        sls_order_dt > least(sls_ship_dt, sls_due_dt) AS dates,
        (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::BIGINT * sls_price) IS NOT TRUE
            AS amounts
    FROM sales_records WHERE NOT is_delta
)
GROUP BY ALL
