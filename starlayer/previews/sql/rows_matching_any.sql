FROM crm_sales_details WHERE (sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0) IS NOT TRUE
