SELECT * REPLACE (NULL::VARCHAR AS cst_firstname, NULL::VARCHAR AS cst_lastname) FROM crm_cust_info
