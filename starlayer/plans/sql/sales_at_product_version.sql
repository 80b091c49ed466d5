SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date,
    sls_sales AS sales_amount, sls_quantity AS quantity, prd_id AS product_id, prd_start_dt AS version_start,
    prd_cost AS unit_cost, sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM (SELECT *, row_number() OVER () AS line FROM silver_sales)
LEFT JOIN silver_products ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
    AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY line ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC) = 1
