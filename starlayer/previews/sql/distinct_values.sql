SELECT min(cst_marital_status) AS cst_marital_status, min(cst_gndr) AS cst_gndr, count(*) AS row_count
FROM crm_cust_info AS raw GROUP BY upper(rtrim(raw.cst_marital_status, ' ')), upper(rtrim(raw.cst_gndr, ' '))
