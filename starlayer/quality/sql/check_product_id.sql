SELECT prd_id, count(*) AS duplicate_count FROM crm_prd_info GROUP BY ALL HAVING prd_id IS NULL OR duplicate_count > 1
