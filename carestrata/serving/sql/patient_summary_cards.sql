-- uses: patient_context_mart
SELECT
    patient_token, gender_identity, hrt_category, hrt_regimen, age_years, age_band, state,
    policy_status, subscription_status, plan_type, mrr, tenure_months,
    ifnull(completed_90d, 0) AS completed_90d, ifnull(no_shows_90d, 0) AS no_shows_90d,
    latest_lab_date, tenure_months || ' mo' AS tenure_text,
    if(isfinite(mrr), printf('$%.0f', if(abs(mrr) <= 0.5, 0, mrr)), NULL) AS mrr_text,
    ifnull(
        MAP {'Protected': 'green', 'Neutral': 'yellow', 'Restricted': 'red'}[policy_status], 'white'
    ) AS policy_badge
FROM patient_context_mart
SEMI JOIN questions USING (patient_token)
