SELECT * REPLACE (replace(cid, '-', '') AS cid) FROM erp_loc_a101
