SELECT fields[1]::BIGINT AS prd_id, fields[2] AS prd_key, fields[3] AS prd_nm, fields[4]::INT AS prd_cost,
    fields[5] AS prd_line, fields[6]::TIMESTAMP AS prd_start_dt, fields[7]::TIMESTAMP AS prd_end_dt
FROM accepted_fields WHERE feed = 'crm_prd_info'
