SELECT sls_ord_num, sls_prd_key, sls_cust_id, amount AS sls_sales, sls_quantity,
    coalesce(unit, derived) AS sls_price, unit IS NULL AND derived IS NOT NULL AS price_derived
FROM (
    SELECT *, nullif(abs(sls_price::BIGINT), 0) AS unit,
        coalesce(sls_quantity * unit, if(sls_sales > 0, sls_sales, NULL)) AS amount,
        amount // nullif(sls_quantity, 0) AS derived
    FROM crm_sales_details
)
