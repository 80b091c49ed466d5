SELECT upper(rtrim(number, ' ')) AS customer_number, count(*) FILTER (source = 1) AS crm_rows,
    count(*) FILTER (source = 2) AS demographic_rows, count(*) FILTER (source = 3) AS location_rows
FROM (
    SELECT 1 AS source, cst_key AS number FROM silver_customers
    UNION ALL SELECT 2, cid FROM silver_demographics
    UNION ALL SELECT 3, cid FROM silver_locations
)
WHERE number IS NOT NULL
GROUP BY ALL HAVING [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
