-- The data lines of the known feeds, split into fields of which the empty ones are null.
SELECT *, list_transform(string_split(line_text, ','), lambda field: nullif(field, '')) AS fields
FROM (SELECT * REPLACE (regexp_replace(line_text, '\r$', '') AS line_text) FROM feed_lines)
JOIN feed_columns USING (feed)
WHERE line_no <> 1 AND line_text <> ''
