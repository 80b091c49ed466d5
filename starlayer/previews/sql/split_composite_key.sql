SELECT * REPLACE (prd_key[7:] AS prd_key), replace(raw.prd_key[1:5], '-', '_') AS cat_id FROM crm_prd_info AS raw
