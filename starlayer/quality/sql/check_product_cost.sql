SELECT prd_id, prd_cost FROM crm_prd_info WHERE prd_cost < 0
