-- uses: fact_visits
SELECT
    patient_id_raw,
    count(*) FILTER (is_completed AND visit_date >= DATE '2024-10-02') AS completed_90d,
    count(*) FILTER (is_no_show AND visit_date >= DATE '2024-10-02') AS no_shows_90d
FROM fact_visits
GROUP BY patient_id_raw
