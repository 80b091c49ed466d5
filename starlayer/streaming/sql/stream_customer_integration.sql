SELECT * EXCLUDE (customer_key) FROM dim_customers
