-- uses: silver_lab_results, dim_patient
SELECT
    lab_id, patient_token, patient_id_raw, hrt_category, state,
    lab.* EXCLUDE (lab_id, patient_id_raw),
    (result_value BETWEEN therapeutic_target_low AND therapeutic_target_high) IS TRUE
        AS is_in_therapeutic_target,
    result_value - (therapeutic_target_low + therapeutic_target_high) / 2
        AS deviation_from_target_midpoint,
    year(lab_date) AS lab_year, month(lab_date) AS lab_month, quarter(lab_date) AS lab_quarter
FROM silver_lab_results AS lab
LEFT JOIN dim_patient USING (patient_id_raw)
