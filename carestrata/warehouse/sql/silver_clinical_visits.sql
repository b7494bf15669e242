SELECT
    * EXCLUDE (received_at) RENAME (patient_id AS patient_id_raw, date AS visit_date),
    status IS NOT DISTINCT FROM 'Completed' AS is_completed,
    status IS NOT DISTINCT FROM 'No-Show' AS is_no_show,
    status IS NOT DISTINCT FROM 'Canceled' AS is_canceled,
    coalesce(
        if(contains(visit_type, 'HRT'), 'HRT Management', NULL),
        -- The line of care of each other visit type.
        MAP {'Intake': 'Onboarding', 'Mental Health': 'Behavioural Health', 'Urgent': 'Urgent Care'}
            [visit_type],
        'Administrative'
    ) AS visit_category
FROM clinical_visits
WHERE visit_id IS NOT NULL AND patient_id IS NOT NULL
