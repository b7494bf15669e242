-- Joins every run of a document's words to the benchmark's windows of the same length.
WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS doc, is_item, doc_id, item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
),
items AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM split WHERE is_item AND width > 0
),
windows AS (
    SELECT item_id, unnest([
        array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)
    ]) AS passage
    FROM items
),
runs AS (
    SELECT doc, width, unnest(range(len(words) - width + 1)) AS start, unnest([
        array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)
    ]) AS passage
    FROM split JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
    WHERE NOT is_item
),
found AS (
    SELECT
        doc, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc, item_id, unnest(range(start, start + width)) AS place
        FROM runs JOIN windows USING (passage)
    )
    GROUP BY doc
)
SELECT
    doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, found.doc IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc)
WHERE NOT is_item
