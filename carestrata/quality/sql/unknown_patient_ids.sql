WITH used AS (
    SELECT 'subscriptions' AS table_name, patient_id FROM subscriptions
    UNION ALL SELECT 'lab_results', patient_id FROM lab_results
    UNION ALL SELECT 'clinical_visits', patient_id FROM clinical_visits
),
strangers AS (
    SELECT table_name, patient_id, count(*) AS row_count
    FROM used ANTI JOIN patients USING (patient_id)
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_name, strangers.patient_id, row_count,
    if(count(DISTINCT patients.patient_id) = 1, min(patients.patient_id), NULL) AS likely_patient_id
FROM strangers
LEFT JOIN patients
    ON lower(trim(patients.patient_id, ' ')) = lower(trim(strangers.patient_id, ' '))
GROUP BY 1, 2, 3
