-- uses: feed_cells
WITH feeds AS (
    SELECT unnest(['patients', 'subscriptions', 'lab_results', 'clinical_visits']) AS name
),
profiled AS (
    SELECT unnest(
        ['patient_id', 'state', 'gender_identity', 'hrt_regimen', 'birth_date', 'start_date']
    ) AS name
)
SELECT 'rows' AS measure, name AS table_name, '*' AS column_name,
    (SELECT count(*) FROM feed_records AS r WHERE r.table_name = name) AS row_count
FROM feeds
UNION ALL
SELECT 'nulls', 'patients', name, (
    SELECT count(*) FROM feed_cells AS c
    WHERE c.table_name = 'patients' AND c.column_name = name AND value IS NULL
)
FROM profiled
UNION ALL
SELECT 'orphans', name, 'patient_id', (
    SELECT count(*) FROM feed_records AS r ANTI JOIN patients USING (patient_id)
    WHERE r.table_name = name
)
FROM feeds
WHERE name <> 'patients'
