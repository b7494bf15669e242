-- uses: dim_patient
SELECT
    [
        'state+hrt_category+subscription_status', 'state+hrt_category', 'state+subscription_status',
        'state', 'hrt_category+subscription_status', 'hrt_category', 'subscription_status', 'total'
    ][grouping(state, hrt_category, subscription_status) + 1] AS breakdown,
    state, hrt_category, subscription_status, count(DISTINCT patient_token) AS patient_count
FROM dim_patient
WHERE is_active
GROUP BY CUBE (state, hrt_category, subscription_status)
