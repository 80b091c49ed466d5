-- Every customer record with an id from both extracts, cleaned. Of rival records, the lowest precedence wins.
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
        AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cst_create_date, is_delta, raw,
    row_number() OVER (
        ORDER BY raw.cst_create_date DESC NULLS LAST, raw.cst_key NULLS FIRST, raw.cst_firstname NULLS FIRST,
            raw.cst_lastname NULLS FIRST, raw.cst_marital_status NULLS FIRST, raw.cst_gndr NULLS FIRST
    ) AS precedence
FROM (SELECT *, false AS is_delta FROM crm_cust_info UNION ALL SELECT *, true FROM crm_cust_delta) AS raw
WHERE cst_id IS NOT NULL
