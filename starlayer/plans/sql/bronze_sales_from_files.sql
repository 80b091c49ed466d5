SELECT fields[1] AS sls_ord_num, fields[2] AS sls_prd_key, fields[3]::BIGINT AS sls_cust_id,
    fields[4]::INT AS sls_order_dt, fields[5]::INT AS sls_ship_dt, fields[6]::INT AS sls_due_dt,
    fields[7]::INT AS sls_sales, fields[8]::INT AS sls_quantity, fields[9]::INT AS sls_price
FROM accepted_fields WHERE feed = 'crm_sales_details'
