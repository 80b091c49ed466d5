WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS spelled
    FROM texts, sizes WHERE side = 'document' OR size = least(len(words), 10)
), hits AS (
    SELECT ours.id, theirs.id::VARCHAR AS item_id, unnest(range(ours.place, ours.place + ours.size)) AS word
    FROM windows AS ours JOIN windows AS theirs USING (spelled) WHERE ours.side = 'document' AND theirs.side = 'item'
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE side = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
