SELECT COLUMNS('^sls_'), is_delta AS from_delta
FROM (
    FROM sales_records ANTI JOIN crm_sales_delta USING (sls_ord_num) WHERE NOT is_delta
    UNION ALL FROM sales_records WHERE is_delta AND sls_ord_num IS NOT NULL
)
