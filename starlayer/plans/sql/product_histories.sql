-- The cleaned product versions beside their raw rows, before and after the next extract is merged in.
SELECT prd_id, replace(raw.prd_key[1:5], '-', '_') AS cat_id, raw.prd_key[7:] AS prd_key, prd_nm,
    coalesce(raw.prd_cost, 0) AS prd_cost,
    CASE upper(trim(raw.prd_line, ' '))
        WHEN 'M' THEN 'MOUNTAIN' WHEN 'R' THEN 'ROAD' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring'
        ELSE 'n/a'
    END AS prd_line,
    raw.prd_start_dt::DATE AS prd_start_dt,
    lead(raw.prd_start_dt::DATE) OVER in_order - 1 AS prd_end_dt,
    merged, raw
FROM (
    SELECT *, false AS merged FROM crm_prd_info
    UNION ALL SELECT *, true FROM crm_prd_info ANTI JOIN crm_prd_delta USING (prd_id)
    UNION ALL SELECT *, true FROM crm_prd_delta WHERE prd_id IS NOT NULL
) AS raw
WINDOW in_order AS (
    PARTITION BY merged, upper(rtrim(raw.prd_key, ' '))
    ORDER BY raw.prd_start_dt NULLS FIRST, raw.prd_id NULLS FIRST, raw.prd_key NULLS FIRST,
        raw.prd_nm NULLS FIRST, raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST, raw.prd_end_dt NULLS FIRST
)
