SELECT backlog_date, count(*) AS open_lines, coalesce(sum(sls_sales), 0)::BIGINT AS open_amount,
    count(*) FILTER (sls_due_dt < backlog_date) AS overdue_lines
FROM (SELECT *, sls_order_dt + unnest(range(sls_ship_dt - sls_order_dt))::INT AS backlog_date FROM silver_sales)
GROUP BY ALL
