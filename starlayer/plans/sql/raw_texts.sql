-- Every value in a text column of the six raw tables.
SELECT 'crm_cust_info' AS table_name, column_name, value FROM crm_cust_info
UNPIVOT INCLUDE NULLS (value FOR column_name IN (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr))
UNION ALL SELECT 'crm_prd_info', column_name, value FROM crm_prd_info
UNPIVOT INCLUDE NULLS (value FOR column_name IN (prd_key, prd_nm, prd_line))
UNION ALL SELECT 'crm_sales_details', column_name, value FROM crm_sales_details
UNPIVOT INCLUDE NULLS (value FOR column_name IN (sls_ord_num, sls_prd_key))
UNION ALL SELECT 'erp_cust_az12', column_name, value FROM erp_cust_az12
UNPIVOT INCLUDE NULLS (value FOR column_name IN (cid, gen))
UNION ALL SELECT 'erp_loc_a101', column_name, value FROM erp_loc_a101
UNPIVOT INCLUDE NULLS (value FOR column_name IN (cid, cntry))
UNION ALL SELECT 'erp_px_cat_g1v2', column_name, value FROM erp_px_cat_g1v2
UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, cat, subcat, maintenance))
