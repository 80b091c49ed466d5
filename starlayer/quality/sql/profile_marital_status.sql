SELECT value AS cst_marital_status, row_count FROM profile_coded_values WHERE column_name = 'cst_marital_status'
