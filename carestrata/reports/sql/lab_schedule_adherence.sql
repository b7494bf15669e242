-- uses: silver_patients, silver_lab_results
WITH enrolments AS (
    SELECT patient_token, patient_id_raw, min(start_date) AS enrolled
    FROM silver_patients WHERE is_active GROUP BY ALL
),
periods AS (
    SELECT *, enrolled + unnest(range(0, DATE '2024-12-31' - enrolled - 89, 91))::INTEGER AS opens
    FROM enrolments
),
judged AS (
    SELECT patient_token, opens, EXISTS (
        FROM silver_lab_results AS lab
        WHERE lab.patient_id_raw = periods.patient_id_raw AND lab_date BETWEEN opens AND opens + 90
    ) AS met
    FROM periods
),
runs AS (
    SELECT *, count(*) FILTER (NOT met) OVER (PARTITION BY patient_token, met_so_far) AS missed
    FROM (
        SELECT
            *, count(*) FILTER (met) OVER (PARTITION BY patient_token ORDER BY opens) AS met_so_far
        FROM judged
    )
)
SELECT
    patient_token, count(opens) AS periods_due, count(*) FILTER (met) AS periods_met,
    periods_met / nullif(periods_due, 0) AS adherence, ifnull(max(missed), 0) AS longest_miss
FROM enrolments
LEFT JOIN runs USING (patient_token)
GROUP BY patient_token
