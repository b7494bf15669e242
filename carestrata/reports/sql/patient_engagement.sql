-- uses: silver_patients, silver_clinical_visits
SELECT *, (rank() OVER (ORDER BY completed) - 1) / count(*) OVER () AS engagement_score
FROM (
    SELECT
        patient_token,
        count(DISTINCT visit_id) FILTER (is_completed) AS completed,
        count(DISTINCT visit_id) FILTER (is_no_show) AS no_shows,
        count(DISTINCT visit_id) FILTER (is_canceled) AS canceled,
        completed / nullif(completed + no_shows + canceled, 0) AS attendance_rate,
        DATE '2024-12-31' - max(visit_date) FILTER (is_completed) AS days_since_visit
    FROM silver_patients
    LEFT JOIN (FROM silver_clinical_visits WHERE year(visit_date) = 2024) USING (patient_id_raw)
    GROUP BY patient_token
)
