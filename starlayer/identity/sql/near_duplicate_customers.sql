-- levenshtein counts bytes, so each pair of names is first respelled with one ASCII character per code point.
WITH pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
        upper(a.last_name) AS name_a, upper(b.last_name) AS name_b,
        list_sort(list_distinct(string_split(name_a || name_b, ''))) AS alphabet
    FROM dim_customers AS a
    JOIN dim_customers AS b ON a.birthdate = b.birthdate AND upper(a.first_name) = upper(b.first_name)
    WHERE a.customer_id < b.customer_id AND a.first_name <> '' AND a.last_name <> '' AND b.last_name <> ''
)
SELECT customer_id_a, customer_id_b,
    min(levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(name_a, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(name_b, '')], '')
    ))::INT AS name_distance
FROM pairs GROUP BY ALL HAVING name_distance <= 2
