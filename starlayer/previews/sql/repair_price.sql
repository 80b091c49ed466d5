SELECT sls_ord_num, sls_prd_key, sls_cust_id, raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt,
    raw.sls_sales, sls_quantity, sls_price
FROM sales_records WHERE NOT is_delta
