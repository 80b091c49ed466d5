SELECT value AS gen, row_count FROM profile_coded_values WHERE column_name = 'gen'
