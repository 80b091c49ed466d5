SELECT DISTINCT bdate FROM erp_cust_az12 WHERE year(bdate) < 1924
