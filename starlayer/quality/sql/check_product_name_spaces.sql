SELECT value AS prd_nm FROM check_stray_spaces WHERE column_name = 'prd_nm'
