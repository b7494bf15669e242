SELECT
    * RENAME (patient_id AS patient_id_raw),
    12 * mrr AS arr,
    date_diff('month', start_date, coalesce(end_date, DATE '2024-12-31')) AS tenure_months,
    status IS NOT DISTINCT FROM 'Canceled' AS is_churned
FROM subscriptions
WHERE subscription_id IS NOT NULL AND patient_id IS NOT NULL
