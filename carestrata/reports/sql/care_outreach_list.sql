-- uses: clinical_dashboard, silver_clinical_visits
SELECT
    patient_token, labs_overdue_90d, has_out_of_range_lab, latest_lab_date,
    max(visit_date) FILTER (is_completed AND visit_date <= DATE '2024-12-31')
        AS last_completed_visit,
    min(visit_date) FILTER (NOT is_canceled AND visit_date > DATE '2024-12-31') AS next_visit,
    next_visit IS NULL AS needs_booking
FROM clinical_dashboard
LEFT JOIN silver_clinical_visits ON sha256(patient_id_raw) = patient_token
WHERE is_active AND (labs_overdue_90d OR has_out_of_range_lab)
GROUP BY 1, 2, 3, 4
