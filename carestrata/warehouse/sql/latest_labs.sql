-- uses: silver_lab_results
SELECT DISTINCT ON (patient_id_raw, test_name)
    patient_id_raw, test_name, lab_id, lab_date, result_value, unit, flag,
    therapeutic_target_low, therapeutic_target_high,
    (result_value BETWEEN therapeutic_target_low AND therapeutic_target_high) IS TRUE
        AS is_in_therapeutic_target
FROM silver_lab_results
ORDER BY
    lab_date DESC NULLS LAST, lab_id DESC, result_value DESC, unit DESC NULLS LAST,
    flag DESC NULLS LAST
