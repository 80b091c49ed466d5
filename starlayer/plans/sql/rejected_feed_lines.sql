SELECT file_name, line_no, feed, 'field_count' AS reason, NULL::VARCHAR AS column_name, line_text
FROM feed_fields WHERE len(fields) <> len(names)
UNION ALL
SELECT file_name, line_no, feed,
    CASE WHEN kind = 'text' THEN 'too_long' WHEN kind LIKE '%int' THEN 'bad_number' ELSE 'bad_date' END,
    name, line_text
FROM (
    SELECT *, unnest(fields) AS field, unnest(names) AS name, unnest(kinds) AS kind,
        generate_subscripts(fields, 1) AS place
    FROM feed_fields WHERE len(fields) = len(names)
)
WHERE field IS NOT NULL AND NOT CASE kind
    WHEN 'text' THEN length(field) <= 50
    WHEN 'int' THEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INT) IS NOT NULL
    WHEN 'bigint' THEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
    ELSE regexp_full_match(field, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND (kind = 'timestamp' OR length(field) = 10)
        AND field NOT LIKE '0000%' AND try_cast(left(field, 10) AS DATE) IS NOT NULL
END
QUALIFY place = min(place) OVER (PARTITION BY file_name, line_no)
