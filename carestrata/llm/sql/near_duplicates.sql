-- Compares every two documents that share a shingle, and follows the links to their end.
WITH RECURSIVE split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS doc, doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT doc, shingle, count(*) OVER (PARTITION BY doc) AS size
    FROM (
        SELECT DISTINCT doc, unnest([
            array_to_string(words[n:n + 4], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
        FROM split
        WHERE len(words) > 0
    )
),
links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc, doc_id AS reached_id FROM split
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (doc)
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc = split.doc) AS n_shingles,
    (SELECT min(reached_id) FROM reached WHERE reached.doc = split.doc) AS component_id
FROM split
