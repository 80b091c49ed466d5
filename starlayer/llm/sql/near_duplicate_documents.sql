WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i + 1:i + 4], ' ') FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
    FROM texts
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS (
    SELECT ours.doc_id, theirs.doc_id AS other FROM entries AS ours JOIN entries AS theirs USING (shingle)
    GROUP BY ours.doc_id, theirs.doc_id, ours.size, theirs.size
    HAVING 100 * count(*) >= 80 * (ours.size + theirs.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS origin FROM shingled UNION SELECT other, origin FROM reach JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, len(shingles) AS n_shingles FROM shingled) JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
