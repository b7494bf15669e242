-- uses: latest_labs
SELECT
    patient_id_raw,
    max(lab_date) AS latest_lab_date,
    string_agg(test_name || ' ' || shown || ' ' || unit || ' [' || verdict || ']', ', '
        ORDER BY test_name) AS lab_text
FROM (
    SELECT
        *,
        regexp_replace(printf('%.1f', floor(result_value * 10 + 0.5) / 10), '\.0$', '') AS shown,
        if(
            is_in_therapeutic_target,
            printf('IN THERAPEUTIC TARGET %.0f-%.0f',
                therapeutic_target_low, therapeutic_target_high),
            flag || ' — outside target'
        ) AS verdict
    FROM latest_labs
)
GROUP BY patient_id_raw
