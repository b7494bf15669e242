-- uses: dim_patient
SELECT
    received_at::DATE AS received_day,
    count(*) FILTER (kept) AS accepted_rows, count(*) FILTER (kept IS NOT TRUE) AS rejected_rows,
    sum(if(kept, ifnull(partners, 1), 0))::BIGINT AS fact_rows,
    count(*) FILTER (kept AND partners IS NULL) AS orphan_rows,
    count(*) FILTER (kept AND received_at::DATE - date > 30) AS late_rows
FROM (
    SELECT
        *,
        lab_id IS NOT NULL AND patient_id IS NOT NULL AND result_value >= 0
            AND NOT isnan(result_value) AS kept
    FROM lab_results
)
LEFT JOIN (SELECT patient_id_raw AS patient_id, count(*) AS partners FROM dim_patient GROUP BY ALL)
    USING (patient_id)
GROUP BY ALL
