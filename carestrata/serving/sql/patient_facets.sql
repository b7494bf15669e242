-- uses: dim_patient
SELECT
    facet, facet_value, count(DISTINCT patient_token) AS patient_count,
    row_number() OVER (PARTITION BY facet ORDER BY facet_value)::INTEGER AS position
FROM (
    SELECT
        patient_token, unnest(['gender_identity', 'hrt_category', 'state']) AS facet,
        unnest([gender_identity, hrt_category, state]) AS facet_value
    FROM dim_patient
    WHERE subscription_status = 'Active'
)
WHERE facet_value IS NOT NULL
GROUP BY facet, facet_value
