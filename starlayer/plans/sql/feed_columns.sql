-- The feeds in load order, with the names and kinds of their fields.
SELECT * FROM (VALUES
    (1, 'crm_cust_info',
        ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'],
        ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
    (2, 'crm_prd_info',
        ['prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt', 'prd_end_dt'],
        ['bigint', 'text', 'text', 'int', 'text', 'timestamp', 'timestamp']),
    (3, 'crm_sales_details',
        ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt',
         'sls_sales', 'sls_quantity', 'sls_price'],
        ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
    (4, 'erp_loc_a101', ['cid', 'cntry'], ['text', 'text']),
    (5, 'erp_cust_az12', ['cid', 'bdate', 'gen'], ['text', 'date', 'text']),
    (6, 'erp_px_cat_g1v2', ['id', 'cat', 'subcat', 'maintenance'], ['text', 'text', 'text', 'text'])
) AS feeds(step, feed, names, kinds)
