-- uses: silver_clinical_visits
SELECT
    *, completed / nullif(working_days, 0) AS visits_per_day,
    rank() OVER (PARTITION BY month_start ORDER BY completed DESC)::INTEGER AS load_rank
FROM (
    SELECT
        provider_id, date_trunc('month', visit_date)::DATE AS month_start, count(*) AS booked,
        count(*) FILTER (is_completed) AS completed, count(*) FILTER (is_no_show) AS no_shows,
        count(*) FILTER (is_canceled) AS canceled,
        count(DISTINCT patient_id_raw) FILTER (is_completed) AS patients_seen,
        count(DISTINCT visit_date) FILTER (is_completed) AS working_days
    FROM silver_clinical_visits
    WHERE provider_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY ALL
)
