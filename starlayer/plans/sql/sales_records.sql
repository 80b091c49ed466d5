-- Every sales line of both extracts, cleaned and beside its raw row.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    if(COLUMNS('_dt$') BETWEEN 10000000 AND 99999999, try_strptime(COLUMNS('_dt$')::VARCHAR, '%Y%m%d')::DATE, NULL),
    CASE WHEN sls_quantity IS NOT NULL AND sls_price IS NOT NULL THEN sls_quantity * abs(sls_price::BIGINT)
        WHEN sls_sales > 0 THEN sls_sales END AS sls_sales,
    sls_quantity,
    if(sls_price = 0 AND coalesce(sls_quantity, 0) = 0, NULL, sls_price) AS sls_price,
    is_delta, raw
FROM (SELECT *, false AS is_delta FROM crm_sales_details UNION ALL SELECT *, true FROM crm_sales_delta) AS raw
