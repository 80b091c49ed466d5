SELECT * EXCLUDE (overall),
    CASE WHEN (cumulative_amount - sales_amount)::HUGEINT * 100 < overall * 80 THEN 'A'
        WHEN (cumulative_amount - sales_amount)::HUGEINT * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS sales_rank, (sum(sales_amount) OVER ranking)::BIGINT AS cumulative_amount,
        sum(sales_amount) OVER () AS overall
    FROM (
        SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, sum(sls_sales)::BIGINT AS sales_amount
        FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY ALL HAVING sales_amount > 0
    )
    WINDOW ranking AS (ORDER BY sales_amount DESC, product_number)
)
