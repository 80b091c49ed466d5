SELECT nullif(due, 0) AS sls_due_dt
FROM (SELECT sls_due_dt AS due FROM crm_sales_details) WHERE due NOT BETWEEN 19000101 AND 20500101
