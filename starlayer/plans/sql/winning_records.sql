-- The record that wins for each customer, in each of the two extracts.
FROM customer_records QUALIFY precedence = min(precedence) OVER (PARTITION BY cst_id, is_delta)
