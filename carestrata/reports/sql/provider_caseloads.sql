-- uses: clinical_dashboard, silver_clinical_visits
WITH last_visits AS (
    SELECT sha256(patient_id_raw) AS patient_token, provider_id, visit_date
    FROM silver_clinical_visits
    WHERE is_completed AND visit_date <= DATE '2024-12-31' AND provider_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id_raw ORDER BY visit_date DESC, provider_id DESC
    ) = 1
)
SELECT
    provider_id, count(DISTINCT patient_token) AS patient_count,
    count(DISTINCT patient_token) FILTER (visit_date IS NULL OR visit_date < DATE '2024-10-02')
        AS not_seen_90d,
    count(DISTINCT patient_token) FILTER (clinical_dashboard.labs_overdue_90d) AS labs_overdue_90d,
    count(DISTINCT patient_token) FILTER (has_out_of_range_lab) AS labs_out_of_range
FROM clinical_dashboard
LEFT JOIN last_visits USING (patient_token)
WHERE is_active
GROUP BY provider_id
