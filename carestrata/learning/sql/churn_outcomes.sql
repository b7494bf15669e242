-- uses: silver_subscriptions
SELECT
    sha256(patient_id_raw) AS patient_token,
    max(ifnull(end_date, DATE '9999-01-01')) <= DATE '2024-12-31' AS churned,
    patient_token[1] IN ('0', '1', '2', '3') AS held_out
FROM silver_subscriptions
WHERE start_date <= DATE '2024-06-30' AND (end_date IS NULL OR end_date > DATE '2024-06-30')
GROUP BY patient_id_raw
