WITH days AS (
    SELECT sls_order_dt AS day, count(*) AS lines FROM silver_sales WHERE sls_order_dt < '2025-01-01' GROUP BY ALL
), calendar AS (
    SELECT unnest(range(min(day), DATE '2025-01-01', INTERVAL 7 DAY))::DATE AS order_date FROM days GROUP BY isodow(day)
)
SELECT order_date, coalesce(max(lines) FILTER (day = order_date), 0) AS line_count,
    coalesce(list_reverse_sort(max_by(lines, day, 8) FILTER (day < order_date))[5], 0) AS usual_lines,
    CASE WHEN usual_lines < 20 THEN 'unknown' WHEN line_count = 0 THEN 'missing'
        WHEN abs(line_count - usual_lines) <= 5 * sqrt(usual_lines) THEN 'usual'
        WHEN line_count * 1.75 < usual_lines THEN 'low' WHEN line_count > usual_lines * 1.75 THEN 'high'
        ELSE 'usual' END AS verdict
FROM calendar JOIN days ON isodow(day) = isodow(order_date) AND day <= order_date
GROUP BY order_date HAVING line_count > 0 OR usual_lines > 0
