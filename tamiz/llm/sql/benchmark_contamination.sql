WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id::VARCHAR AS item_id, span,
           unnest(list_transform(range(len(words) - span + 1), lambda i: array_to_string(words[i + 1:i + span], ' '))) AS run
    FROM (SELECT *, least(len(words), 13) AS span FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), windows AS (
    SELECT doc_id, unnest(range(len(words) - span + 1)) AS place,
           unnest(list_transform(range(len(words) - span + 1), lambda i: array_to_string(words[i + 1:i + span], ' '))) AS run
    FROM texts JOIN (SELECT DISTINCT span FROM item_windows) ON len(words) >= span
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + span)) AS word FROM windows JOIN item_windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
