SELECT value AS cntry, row_count FROM profile_coded_values WHERE column_name = 'cntry'
