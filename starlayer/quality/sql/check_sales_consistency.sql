SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::BIGINT * sls_price) IS NOT TRUE
ORDER BY ALL NULLS FIRST
