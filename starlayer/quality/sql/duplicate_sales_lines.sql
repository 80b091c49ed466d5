SELECT sls_ord_num AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product_number,
    count(*) AS duplicate_count, count(DISTINCT line) AS distinct_rows
FROM crm_sales_details AS line
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY ALL HAVING duplicate_count > 1
