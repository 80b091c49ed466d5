SELECT * REPLACE (if(bdate > DATE '2025-01-01', NULL, bdate) AS bdate) FROM erp_cust_az12
