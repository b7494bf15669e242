SELECT DISTINCT ON (lab_id)
    * RENAME (date AS lab_date),
    count(DISTINCT received_at) OVER (PARTITION BY lab_id) AS deliveries
FROM lab_results
WHERE lab_id IS NOT NULL
ORDER BY
    received_at DESC, result_value DESC NULLS LAST, patient_id DESC NULLS LAST,
    lab_date DESC NULLS LAST, test_name DESC NULLS LAST, unit DESC NULLS LAST, flag DESC NULLS LAST
