-- uses: feed_records
SELECT
    table_name, row_id AS key_value, count(*) AS row_count, count(DISTINCT record) AS version_count
FROM feed_records
WHERE row_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
