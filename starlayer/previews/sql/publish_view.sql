FROM current_rows
