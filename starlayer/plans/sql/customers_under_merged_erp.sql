-- Customer dimension rows under the merged ERP tables, before and after the next CRM extract is merged in too.
SELECT cst_id AS customer_id, cntry AS country, cst_marital_status AS marital_status,
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate AS birthdate, crm_merged
FROM (
    SELECT COLUMNS('^cst_'), false AS crm_merged FROM silver_customers
    UNION ALL SELECT COLUMNS('^cst_'), true FROM merge_customer_delta
)
LEFT JOIN merged_demographics AS d ON upper(rtrim(cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN merged_locations AS l ON upper(rtrim(cst_key, ' ')) = upper(rtrim(l.cid, ' '))
