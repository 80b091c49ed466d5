-- The silver demographics after the next extract is merged in.
WITH delta AS (
    SELECT regexp_replace(cid, '(?i)^NAS', '') AS cid, if(bdate > DATE '2025-01-01', NULL, bdate) AS bdate,
        coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a') AS gen
    FROM erp_cust_delta WHERE cid IS NOT NULL
)
FROM delta UNION ALL SELECT cid, bdate, gen
FROM silver_demographics AS stored ANTI JOIN delta ON upper(rtrim(stored.cid, ' ')) = upper(rtrim(delta.cid, ' '))
