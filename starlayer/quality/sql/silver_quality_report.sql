SELECT check_no, result_rows, if(check_no IN (3, 7, 13, 14, 16), NULL, result_rows = 0) AS passed
FROM (
    SELECT 1 AS check_no, count(*) AS result_rows FROM check_customer_id WHERE layer = 'silver'
    UNION ALL SELECT 2, count(*) FROM check_customer_key_spaces
    UNION ALL SELECT 3, count(*) FROM profile_marital_status
    UNION ALL SELECT 4, count(*) FROM check_product_id
    UNION ALL SELECT 5, count(*) FROM check_product_name_spaces
    UNION ALL SELECT 6, count(*) FROM check_product_cost
    UNION ALL SELECT 7, count(*) FROM profile_product_line
    UNION ALL SELECT 8, count(*) FROM check_product_date_order
    UNION ALL SELECT 9, count(*) FROM check_raw_due_date
    UNION ALL SELECT 10, count(*) FROM check_sales_date_order
    UNION ALL SELECT 11, count(*) FROM check_sales_consistency
    UNION ALL SELECT 12, count(*) FROM check_birthdate_range
    UNION ALL SELECT 13, count(*) FROM profile_gender
    UNION ALL SELECT 14, count(*) FROM profile_country
    UNION ALL SELECT 15, count(*) FROM check_category_spaces
    UNION ALL SELECT 16, count(*) FROM profile_maintenance
)
