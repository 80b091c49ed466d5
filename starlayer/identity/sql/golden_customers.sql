WITH members AS (
    SELECT *, row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_key) AS place
    FROM dim_customers JOIN customer_identity_clusters USING (customer_id)
), spending AS (
    SELECT cluster_id, sum(sls_sales) AS spent
    FROM silver_sales JOIN customer_identity_clusters ON customer_id = sls_cust_id GROUP BY ALL
)
SELECT cluster_id, cluster_size,
    arg_min(nullif(nullif(first_name, ''), 'n/a'), place) AS first_name,
    arg_min(nullif(nullif(last_name, ''), 'n/a'), place) AS last_name,
    arg_min(nullif(nullif(country, ''), 'n/a'), place) AS country,
    arg_min(nullif(marital_status, 'n/a'), place) AS marital_status,
    arg_min(nullif(gender, 'n/a'), place) AS gender,
    arg_min(birthdate, place) AS birthdate,
    coalesce(max(spent), 0)::BIGINT AS sales_amount
FROM members LEFT JOIN spending USING (cluster_id) GROUP BY ALL
