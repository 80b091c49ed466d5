SELECT layer, cst_id, count(*) AS duplicate_count
FROM (SELECT 'bronze' AS layer, cst_id FROM crm_cust_info UNION ALL SELECT 'silver', cst_id FROM silver_customers)
GROUP BY ALL HAVING cst_id IS NULL OR duplicate_count > 1
