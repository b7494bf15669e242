-- uses: feed_records, fact_lab_results, fact_visits
WITH built (table_name, silver_rows, unmatched_rows, gold_rows) AS (
    SELECT 'patients', (SELECT count(*) FROM silver_patients), count(*),
        (SELECT count(*) FROM dim_patient)
    FROM silver_patients ANTI JOIN silver_subscriptions USING (patient_id_raw)
    UNION ALL
    SELECT 'lab_results', (SELECT count(*) FROM silver_lab_results), count(*),
        (SELECT count(*) FROM fact_lab_results)
    FROM silver_lab_results ANTI JOIN dim_patient USING (patient_id_raw)
    UNION ALL
    SELECT 'clinical_visits', (SELECT count(*) FROM silver_clinical_visits), count(*),
        (SELECT count(*) FROM fact_visits)
    FROM silver_clinical_visits ANTI JOIN dim_patient USING (patient_id_raw)
)
SELECT
    table_name,
    count(record) AS raw_rows,
    count(record) FILTER (row_id IS NULL OR patient_id IS NULL) AS dropped_no_id,
    raw_rows - dropped_no_id - silver_rows AS dropped_other,
    silver_rows, unmatched_rows, gold_rows - silver_rows AS added_rows, gold_rows
FROM built
LEFT JOIN feed_records USING (table_name)
GROUP BY table_name, silver_rows, unmatched_rows, gold_rows
