-- uses: silver_clinical_visits, dim_patient
SELECT
    visit_id, patient_token, patient_id_raw, provider_id, hrt_category, state, age_band, visit_date,
    visit_type, visit_category, status, is_completed, is_no_show, is_canceled,
    year(visit_date) AS visit_year, month(visit_date) AS visit_month,
    quarter(visit_date) AS visit_quarter
FROM silver_clinical_visits
LEFT JOIN dim_patient USING (patient_id_raw)
