SELECT * REPLACE (regexp_replace(cid, '(?i)^NAS', '') AS cid) FROM erp_cust_az12
