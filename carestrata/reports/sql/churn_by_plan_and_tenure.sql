-- uses: patients_by_tenure
SELECT
    plan_type, tenure_cohort, count(DISTINCT patient_token) AS patient_count,
    count(DISTINCT patient_token) FILTER (is_churned) AS churned_patients,
    churned_patients / patient_count AS churn_rate
FROM patients_by_tenure
SEMI JOIN silver_subscriptions USING (patient_id_raw)
GROUP BY plan_type, tenure_cohort
