-- uses: latest_labs
SELECT
    sha256(patient_id_raw) AS patient_token, test_name, lab_id, lab_date, result_value, unit, flag,
    (
        SELECT count(*) FROM silver_lab_results AS s
        WHERE s.patient_id_raw = l.patient_id_raw AND s.test_name IS NOT DISTINCT FROM l.test_name
    ) AS result_count
FROM latest_labs AS l
