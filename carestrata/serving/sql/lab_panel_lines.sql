-- uses: lab_history
SELECT DISTINCT ON (patient_token, test_name)
    patient_token, test_name,
    -- concat skips nulls.
    concat(
        test_name, printf(': %.1f ', result_value), unit, ' ',
        ifnull(MAP {'Normal': '✅', 'High': '🔴', 'Low': '🟠'}[flag], '—'), ' ', flag,
        printf(
            ' [%s TARGET: %.0f–%.0f]', if(is_in_therapeutic_target, 'IN', 'OUT OF'),
            therapeutic_target_low, therapeutic_target_high
        )
    ) AS line,
    lab_date AS collected_on
FROM lab_history
WHERE test_name IS NOT NULL
ORDER BY position
