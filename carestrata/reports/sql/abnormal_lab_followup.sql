-- uses: silver_lab_results, silver_clinical_visits
SELECT
    sha256(patient_id_raw) AS patient_token, test_name, lab_date, next_visit, next_test,
    next_visit - lab_date AS days_to_visit,
    (next_visit <= lab_date + 30 OR next_test <= lab_date + 30) IS TRUE AS followed_up
FROM (
    SELECT
        *,
        (
            SELECT min(visit_date) FROM silver_clinical_visits AS v
            WHERE v.patient_id_raw = f.patient_id_raw AND is_completed AND visit_date >= f.lab_date
        ) AS next_visit,
        (
            SELECT min(l.lab_date) FROM silver_lab_results AS l
            WHERE l.patient_id_raw = f.patient_id_raw AND l.test_name = f.test_name
                AND l.lab_date > f.lab_date
        ) AS next_test
    FROM (
        SELECT DISTINCT patient_id_raw, test_name, lab_date FROM silver_lab_results
        WHERE flag IN ('High', 'Low') AND test_name IS NOT NULL AND lab_date IS NOT NULL
    ) AS f
)
