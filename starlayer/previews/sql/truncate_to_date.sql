SELECT * REPLACE (prd_start_dt::DATE AS prd_start_dt, prd_end_dt::DATE AS prd_end_dt) FROM crm_prd_info
