-- Every window of every document is spelt out and compared with the items' windows.
WITH document_words AS (
    SELECT row_number() OVER () AS line, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))])
            AS phrase
    FROM item_words WHERE len(words) > 0
), document_windows AS (
    SELECT line, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)])
            AS phrase
    FROM document_words JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
), hit_words AS (
    SELECT line, item_id, unnest(range(place, place + width)) AS word
    FROM document_windows JOIN item_windows USING (width, phrase)
), hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (line)
