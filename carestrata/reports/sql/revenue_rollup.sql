-- uses: dim_patient
WITH paying AS (FROM dim_patient WHERE subscription_status = 'Active' AND isfinite(mrr))
SELECT
    breakdown, segment, count(DISTINCT patient_token) AS patient_count, sum(mrr) AS total_mrr,
    12 * sum(mrr) AS arr_projection,
    sum(mrr) / (SELECT nullif(sum(mrr), 0) FROM paying) AS mrr_share
FROM (
    SELECT
        patient_token, mrr, unnest(['state', 'hrt_category', 'plan_type']) AS breakdown,
        unnest([state, hrt_category, plan_type]) AS segment
    FROM paying
)
GROUP BY breakdown, segment
