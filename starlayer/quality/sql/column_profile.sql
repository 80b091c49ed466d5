WITH cells(table_name, column_name, value) AS (
    SELECT 'crm_cust_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'crm_prd_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'crm_sales_details', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'erp_cust_az12', * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'erp_loc_a101', * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_loc_a101)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2)
    UNPIVOT INCLUDE NULLS (value FOR name IN (*))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    if(kind = 'text', count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count,
    if(kind = 'text', max(length(value))::INT, NULL) AS max_length
FROM (SELECT feed AS table_name, unnest(names) AS column_name, unnest(kinds) AS kind FROM feed_columns)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, kind
