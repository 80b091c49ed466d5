SELECT cst_id AS customer_id, attribute, count(DISTINCT value) AS value_count,
    min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT cst_id, unnest(['gender', 'gender', 'birthdate', 'country']) AS attribute,
        unnest([cst_gndr, gen, bdate::VARCHAR, upper(cntry)]) AS value
    FROM integrate_sources
)
WHERE upper(value) <> 'N/A'
GROUP BY ALL HAVING value_count > 1
