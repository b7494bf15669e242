-- uses: silver_lab_results
SELECT DISTINCT
    lab_id, sha256(patient_id_raw) AS patient_token, lab_date, test_name, result_value, unit, flag
FROM silver_lab_results
JOIN patients ON patient_id = patient_id_raw
WHERE is_active AND flag IN ('High', 'Low')
