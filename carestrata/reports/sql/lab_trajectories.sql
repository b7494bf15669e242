-- uses: silver_lab_results
WITH days AS (
    SELECT
        sha256(patient_id_raw) AS patient_token, test_name, lab_date, mean(result_value) AS level,
        level BETWEEN min(therapeutic_target_low) AND min(therapeutic_target_high) AS hit
    FROM silver_lab_results
    WHERE therapeutic_target_low IS NOT NULL AND lab_date IS NOT NULL AND isfinite(result_value)
    GROUP BY 1, 2, 3
)
SELECT
    patient_token, test_name, count(*) AS test_days,
    min(lab_date) AS first_date, max(lab_date) AS last_date,
    first(level ORDER BY lab_date) AS first_level, last(level ORDER BY lab_date) AS last_level,
    min(lab_date) FILTER (hit) - min(lab_date) AS days_to_target,
    len(regexp_extract_all(string_agg(if(hit, 'I', 'O'), '' ORDER BY lab_date), 'IO')) AS relapses
FROM days
GROUP BY ALL
