SELECT regexp_replace(cid, '(?i)^NAS', '') AS cid,
    if(bdate > DATE '2025-01-01', NULL, bdate) AS bdate,
    coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a') AS gen,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_cust_az12
