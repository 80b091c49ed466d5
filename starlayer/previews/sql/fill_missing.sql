SELECT * REPLACE (coalesce(prd_cost, 0) AS prd_cost) FROM crm_prd_info
