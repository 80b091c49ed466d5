SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_cust_id, sls_price,
    quantile_disc(sls_price, 0.5) OVER product AS median_price
FROM crm_sales_details WHERE sls_price > 0 AND sls_prd_key IS NOT NULL
WINDOW product AS (PARTITION BY upper(rtrim(sls_prd_key, ' ')))
QUALIFY count(*) OVER product >= 5 AND (sls_price > 3 * median_price::BIGINT OR 3 * sls_price::BIGINT < median_price)
