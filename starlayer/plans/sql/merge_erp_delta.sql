SELECT customer_id, country, gender, birthdate,
    count(*) FILTER (NOT merged) AS rows_before, count(*) FILTER (merged) AS rows_after
FROM (
    SELECT customer_id, country, gender, birthdate, false AS merged FROM dim_customers
    UNION ALL SELECT customer_id, country, gender, birthdate, true FROM customers_under_merged_erp WHERE NOT crm_merged
)
GROUP BY ALL HAVING rows_before != rows_after
