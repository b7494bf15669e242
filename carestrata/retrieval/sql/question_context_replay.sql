-- uses: dim_patient, silver_lab_results
WITH asked AS (
    SELECT
        question_id, patient_id_raw AS patient_id, copies, asked_at,
        (asked_at - INTERVAL 6 HOUR)::DATE + INTERVAL 6 HOUR AS refreshed_at
    FROM questions
    LEFT JOIN (
        SELECT patient_token, patient_id_raw, count(*) AS copies FROM dim_patient GROUP BY ALL
    ) USING (patient_token)
), labs AS (
    SELECT * REPLACE (result_value::DOUBLE AS result_value), received_at < refreshed_at AS was_known
    FROM asked
    JOIN lab_results USING (patient_id)
    LEFT JOIN (
        SELECT DISTINCT test_name, therapeutic_target_low AS low, therapeutic_target_high AS high
        FROM silver_lab_results
    ) USING (test_name)
    WHERE lab_id IS NOT NULL AND result_value >= 0 AND NOT isnan(result_value)
), newest AS (
    SELECT DISTINCT ON (question_id, test_name)
        question_id, test_name, date, unit,
        regexp_replace(printf('%.1f', floor(result_value * 10 + 0.5) / 10), '\.0$', '') AS shown,
        if(
            result_value BETWEEN low AND high,
            printf('IN THERAPEUTIC TARGET %.0f-%.0f', low, high),
            flag || ' — outside target'
        ) AS verdict
    FROM labs
    WHERE was_known
    ORDER BY
        date DESC NULLS LAST, lab_id DESC, result_value DESC, unit DESC NULLS LAST,
        flag DESC NULLS LAST
), summaries AS (
    SELECT
        question_id,
        max(date) AS latest_lab_date,
        string_agg(test_name || ' ' || shown || ' ' || unit || ' [' || verdict || ']', ', '
            ORDER BY test_name) AS lab_text
    FROM newest
    GROUP BY ALL
), visits AS (
    SELECT
        question_id,
        copies * count(*) FILTER (status = 'Completed' AND date >= refreshed_at::DATE - 90)
            AS completed_90d,
        copies * count(*) FILTER (status = 'No-Show' AND date >= refreshed_at::DATE - 90)
            AS no_shows_90d
    FROM asked
    JOIN clinical_visits USING (patient_id)
    WHERE visit_id IS NOT NULL AND received_at < refreshed_at
    GROUP BY question_id, copies
), unseen AS (
    SELECT question_id, count(DISTINCT lab_id) AS results
    FROM labs
    WHERE NOT was_known AND flag IN ('High', 'Low') AND date <= asked_at::DATE
    GROUP BY ALL
)
SELECT
    question_id, refreshed_at, latest_lab_date, lab_text, completed_90d, no_shows_90d,
    if(patient_id IS NULL, NULL, ifnull(results, 0)) AS unseen_abnormal
FROM asked
LEFT JOIN summaries USING (question_id)
LEFT JOIN visits USING (question_id)
LEFT JOIN unseen USING (question_id)
