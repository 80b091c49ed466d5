SELECT column_name, min(spelling) AS value, count(*) AS row_count
FROM (
    SELECT 'cst_marital_status' AS column_name, cst_marital_status AS spelling FROM silver_customers
    UNION ALL SELECT 'prd_line', prd_line FROM silver_products
    UNION ALL SELECT 'gen', gen FROM silver_demographics
    UNION ALL SELECT 'cntry', cntry FROM silver_locations
    UNION ALL SELECT 'maintenance', maintenance FROM silver_categories
)
GROUP BY column_name, upper(rtrim(spelling, ' '))
ORDER BY column_name, upper(value) NULLS FIRST
