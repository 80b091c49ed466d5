WITH RECURSIVE marks AS (
    SELECT customer_id, [upper(rtrim(customer_number, ' '))] AS mark
    FROM dim_customers WHERE trim(customer_number, ' ') <> ''
    UNION
    SELECT customer_id, [upper(first_name), upper(last_name), birthdate::VARCHAR]
    FROM dim_customers WHERE first_name <> '' AND last_name <> '' AND birthdate IS NOT NULL
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY mark) AS b FROM marks
), reach AS (
    -- The smallest id of a cluster is linked to no smaller one, so only such ids start a walk.
    SELECT customer_id, customer_id AS origin FROM dim_customers ANTI JOIN links ON a = customer_id AND b < a
    UNION
    SELECT b, origin FROM reach JOIN (FROM links UNION SELECT b, a FROM links) ON a = customer_id
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY customer_id
