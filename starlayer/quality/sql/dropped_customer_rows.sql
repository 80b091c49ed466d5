SELECT COLUMNS('^cst_'), if(cst_create_date IS DISTINCT FROM kept, 'older', 'tied') AS reason, kept AS kept_create_date
FROM (
    SELECT raw.*, max(cst_create_date) OVER (PARTITION BY cst_id) AS kept FROM customer_records WHERE NOT is_delta
    QUALIFY precedence > min(precedence) OVER (PARTITION BY cst_id)
)
UNION ALL SELECT *, 'null_id', NULL FROM crm_cust_info WHERE cst_id IS NULL
