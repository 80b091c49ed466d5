SELECT raw.cid, raw.bdate, cleaned.gen FROM erp_cust_az12 AS raw POSITIONAL JOIN silver_demographics AS cleaned
