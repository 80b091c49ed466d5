SELECT value AS cst_key FROM check_stray_spaces WHERE column_name = 'cst_key'
