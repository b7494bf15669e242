SELECT
    status, plan_type, count(*) AS patient_count,
    round(sum(mrr), 2) AS total_mrr, round(mean(mrr), 2) AS avg_mrr,
    row_number() OVER (ORDER BY status NULLS FIRST, plan_type NULLS FIRST)::INTEGER AS position
FROM subscriptions
GROUP BY status, plan_type
