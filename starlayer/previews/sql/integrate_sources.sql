SELECT COLUMNS('^cst_'), bdate, gen, cntry
FROM silver_customers
LEFT JOIN silver_demographics AS d ON upper(rtrim(cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_locations AS l ON upper(rtrim(cst_key, ' ')) = upper(rtrim(l.cid, ' '))
