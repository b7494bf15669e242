-- uses: bronze_patients, bronze_subscriptions, bronze_lab_results, bronze_clinical_visits
-- uses: fact_lab_results, fact_visits, dim_state_policy, patient_context_mart
WITH newest AS (
    SELECT DISTINCT ON (patient_id) sha256(patient_id) AS token, change_kind = 'delete' AS is_erased
    FROM patient_updates
    WHERE patient_id IS NOT NULL AND change_kind IN ('upsert', 'delete')
    ORDER BY changed_at DESC, update_id DESC
), owners (table_name, tokens) AS (
    SELECT 'questions', list(patient_token) FROM questions
    UNION ALL SELECT 'patients', list(sha256(patient_id)) FROM patients
    UNION ALL SELECT 'subscriptions', list(sha256(patient_id)) FROM subscriptions
    UNION ALL SELECT 'lab_results', list(sha256(patient_id)) FROM lab_results
    UNION ALL SELECT 'clinical_visits', list(sha256(patient_id)) FROM clinical_visits
    UNION ALL SELECT 'bronze_patients', list(sha256(patient_id)) FROM bronze_patients
    UNION ALL SELECT 'bronze_subscriptions', list(sha256(patient_id)) FROM bronze_subscriptions
    UNION ALL SELECT 'bronze_lab_results', list(sha256(patient_id)) FROM bronze_lab_results
    UNION ALL SELECT 'bronze_clinical_visits', list(sha256(patient_id)) FROM bronze_clinical_visits
    UNION ALL SELECT 'silver_patients', list(patient_token) FROM silver_patients
    UNION ALL SELECT 'silver_subscriptions', list(sha256(patient_id_raw)) FROM silver_subscriptions
    UNION ALL SELECT 'silver_lab_results', list(sha256(patient_id_raw)) FROM silver_lab_results
    UNION ALL
    SELECT 'silver_clinical_visits', list(sha256(patient_id_raw)) FROM silver_clinical_visits
    UNION ALL SELECT 'dim_patient', list(patient_token) FROM dim_patient
    UNION ALL SELECT 'dim_state_policy', list(NULL::VARCHAR) FROM dim_state_policy
    UNION ALL SELECT 'fact_lab_results', list(sha256(patient_id_raw)) FROM fact_lab_results
    UNION ALL SELECT 'fact_visits', list(sha256(patient_id_raw)) FROM fact_visits
    UNION ALL SELECT 'patient_context_mart', list(patient_token) FROM patient_context_mart
), removed AS (
    SELECT table_name, count(*) AS row_count, count(DISTINCT token) AS patient_count
    FROM (SELECT table_name, unnest(tokens) AS token FROM owners)
    JOIN newest USING (token)
    WHERE is_erased
    GROUP BY ALL
)
SELECT
    table_name,
    ifnull(len(tokens), 0) AS rows_before,
    rows_before - ifnull(row_count, 0) AS rows_after,
    ifnull(patient_count, 0) AS patients_erased
FROM owners
LEFT JOIN removed USING (table_name)
