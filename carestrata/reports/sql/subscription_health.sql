-- uses: patients_by_tenure
SELECT *, churned_count / patient_count AS churn_rate
FROM (
    SELECT
        state, gender_identity, hrt_category, plan_type, subscription_status,
        make_date(year(start_date), month(start_date), 1) AS cohort_month, tenure_cohort,
        count(DISTINCT patient_token) AS patient_count,
        count(*) FILTER (subscription_status = 'Active') AS active_count,
        count(*) FILTER (is_churned) AS churned_count,
        sum(mrr) AS total_mrr, sum(arr) AS arr_projection,
        mean(mrr) AS avg_mrr_per_patient, mean(tenure_months) AS avg_tenure_months
    FROM patients_by_tenure
    GROUP BY ALL
)
