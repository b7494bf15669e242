-- uses: silver_patients, silver_subscriptions
SELECT
    patient_token, patient_id_raw, state, gender_identity, hrt_regimen, hrt_category, birth_date,
    age_years, chart.start_date, is_active, status AS subscription_status, plan_type, mrr, arr,
    tenure_months, is_churned, billing.start_date AS subscription_start_date,
    end_date AS subscription_end_date, ifnull(label, '55+') AS age_band
FROM silver_patients AS chart
LEFT JOIN silver_subscriptions AS billing USING (patient_id_raw)
ASOF LEFT JOIN (
    -- The age bands, each with the first age that no longer belongs to it.
    VALUES (25, '18-24'), (35, '25-34'), (45, '35-44'), (55, '45-54')
) AS bands (below, label) ON age_years < below
