SELECT fields[1]::BIGINT AS cst_id, fields[2] AS cst_key, fields[3] AS cst_firstname, fields[4] AS cst_lastname,
    fields[5] AS cst_marital_status, fields[6] AS cst_gndr, fields[7]::DATE AS cst_create_date
FROM accepted_fields WHERE feed = 'crm_cust_info'
