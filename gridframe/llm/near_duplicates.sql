-- Every two documents that share a shingle are compared exactly.
WITH RECURSIVE document_words AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS line, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT line, doc_id, list_distinct(
        [array_to_string(words[i:i + 2], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))]
    ) AS shingles
    FROM document_words
), members AS (
    SELECT line, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.line AS one, b.line AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.line, b.line, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT line, doc_id FROM sets
    UNION
    SELECT other, doc_id FROM reached JOIN links ON line = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT line, min(doc_id) AS component_id FROM reached GROUP BY line) USING (line)
