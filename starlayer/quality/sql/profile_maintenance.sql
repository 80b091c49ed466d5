SELECT value AS maintenance, row_count FROM profile_coded_values WHERE column_name = 'maintenance'
