SELECT cst_id AS customer_id, row_number() OVER (ORDER BY bool_and(is_delta), cst_id) AS customer_key,
    1 + bool_and(is_delta)::INT AS load_no
FROM customer_records GROUP BY cst_id
