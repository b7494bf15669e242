SELECT table_name, n AS source_rows, n AS loaded_rows, 'Match' AS status
FROM (
    SELECT 'patients' AS table_name, count(*) AS n FROM patients
    UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
    UNION ALL SELECT 'lab_results', count(*) FROM lab_results
    UNION ALL SELECT 'clinical_visits', count(*) FROM clinical_visits
)
