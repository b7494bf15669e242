-- uses: patient_context_mart
SELECT
    patient_token, patient_token[:8] AS display_id, gender_identity, hrt_category, state,
    subscription_status, age_band,
    format('ID: {} | {} | {}', display_id, gender_identity, state) AS label
FROM patient_context_mart
WHERE subscription_status = 'Active'
