SELECT cid,
    coalesce(MAP {'DE': 'GERMANY', 'US': 'united states', 'USA': 'united states'}[upper(name)], name, 'n/a') AS cntry
FROM (SELECT cid, nullif(trim(cntry, ' '), '') AS name FROM erp_loc_a101)
