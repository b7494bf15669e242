-- uses: silver_subscriptions
SELECT
    plan_type, start_date, end_date, date_trunc('month', start_date)::DATE AS first_month,
    if(isfinite(mrr), mrr, 0) AS amount
FROM silver_subscriptions
WHERE start_date <= DATE '2024-12-31' AND (end_date < start_date) IS NOT TRUE
