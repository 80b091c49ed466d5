-- The silver locations after the next extract is merged in.
WITH delta AS (
    SELECT replace(cid, '-', '') AS cid,
        coalesce(MAP {'DE': 'GERMANY', 'US': 'united states', 'USA': 'united states'}[upper(name)], name, 'n/a') AS cntry
    FROM (SELECT cid, nullif(trim(cntry, ' '), '') AS name FROM erp_loc_delta WHERE cid IS NOT NULL)
)
FROM delta UNION ALL SELECT cid, cntry
FROM silver_locations AS stored ANTI JOIN delta ON upper(rtrim(stored.cid, ' ')) = upper(rtrim(delta.cid, ' '))
