-- uses: fact_lab_results
SELECT
    patient_token,
    row_number() OVER (
        PARTITION BY patient_token
        ORDER BY
            lab_date DESC NULLS LAST, test_name NULLS FIRST, lab_id DESC, result_value DESC,
            unit DESC NULLS LAST, flag DESC NULLS LAST
    )::INTEGER AS position,
    lab_id, test_name, result_value, unit, flag, is_in_therapeutic_target,
    therapeutic_target_low, therapeutic_target_high, lab_date
FROM fact_lab_results
SEMI JOIN questions USING (patient_token)
QUALIFY position <= 20
