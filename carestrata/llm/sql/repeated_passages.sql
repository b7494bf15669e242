-- Groups all windows of 35 words by their text, and removes the words under those that repeat.
WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place, unnest([
        array_to_string(words[n + 1:n + 35], ' ') FOR n IN range(len(words) - 34)
    ]) AS passage
    FROM split
),
judged AS (
    SELECT
        doc, word, place,
        bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM placed)
)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc)
GROUP BY doc, doc_id
