SELECT COLUMNS('^cst_') FROM customer_records QUALIFY precedence = min(precedence) OVER (PARTITION BY cst_id)
