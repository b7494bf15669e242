-- uses: begun_subscriptions
SELECT
    plan_type, first_month AS cohort_month, months_since, count(*) AS cohort_size,
    count(*) FILTER ((end_date <= last_day(first_month + to_months(months_since))) IS NOT TRUE)
        AS retained,
    retained / cohort_size AS retention_rate
FROM (
    SELECT
        *,
        unnest(range(date_diff('month', first_month, DATE '2025-01-01')))::INTEGER AS months_since
    FROM begun_subscriptions
)
GROUP BY 1, 2, 3
