SELECT date_trunc('month', order_date)::DATE AS order_month, upper(country) AS country, category,
    count(*) FILTER (state = 'old') AS old_rows, count(*) FILTER (state = 'new') AS new_rows,
    coalesce(sum(sales_amount) FILTER (state = 'old'), 0)::BIGINT AS old_amount,
    coalesce(sum(sales_amount) FILTER (state = 'new'), 0)::BIGINT AS new_amount,
    coalesce(sum(sales_amount) FILTER (state = 'middle'), 0)::BIGINT - old_amount AS order_effect,
    new_amount - old_amount - order_effect AS master_effect
FROM (
    SELECT 'old' AS state, order_date, country, category, sales_amount FROM sales_with_dimensions
    UNION ALL SELECT 'new', order_date, country, category, sales_amount FROM sales_after_deltas
    UNION ALL SELECT 'middle', sls_order_dt, country, category, sls_sales FROM merge_sales_delta
    LEFT JOIN dim_customers ON sls_cust_id = customer_id
    LEFT JOIN dim_products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
)
GROUP BY 1, 2, 3
