-- uses: silver_clinical_visits
WITH days AS (
    SELECT DISTINCT sha256(patient_id_raw) AS patient_token, visit_date
    FROM silver_clinical_visits
    WHERE is_completed AND visit_date IS NOT NULL
),
openings AS (
    SELECT patient_token, visit_date AS first_visit
    FROM days AS d
    WHERE NOT EXISTS (
        FROM days AS e
        WHERE e.patient_token = d.patient_token AND d.visit_date - e.visit_date BETWEEN 1 AND 90
    )
)
SELECT
    days.patient_token, first_visit, max(visit_date) AS last_visit, count(*) AS visit_days,
    last_visit < DATE '2024-10-02' AS lapsed
FROM days
ASOF JOIN openings ON days.patient_token = openings.patient_token AND visit_date >= first_visit
GROUP BY 1, 2
