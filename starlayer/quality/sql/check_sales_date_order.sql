SELECT * EXCLUDE (dwh_create_date) FROM silver_sales WHERE sls_order_dt > least(sls_ship_dt, sls_due_dt)
