SELECT value AS prd_line, row_count FROM profile_coded_values WHERE column_name = 'prd_line'
