-- uses: bronze_patients, bronze_subscriptions, bronze_lab_results, bronze_clinical_visits
SELECT 'patients' AS table_name, patient_id AS row_id, patient_id, to_json(r) AS record
FROM bronze_patients AS r
UNION ALL
SELECT 'subscriptions', subscription_id, patient_id, to_json(r) FROM bronze_subscriptions AS r
UNION ALL
SELECT 'lab_results', lab_id, patient_id, to_json(r) FROM bronze_lab_results AS r
UNION ALL
SELECT 'clinical_visits', visit_id, patient_id, to_json(r) FROM bronze_clinical_visits AS r
