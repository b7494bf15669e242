-- uses: dim_patient, lab_summaries, recent_visits, current_state_policy
SELECT
    patient_token, patient_id_raw, state, gender_identity, hrt_regimen, hrt_category, age_years,
    age_band, subscription_status, plan_type, mrr, tenure_months, latest_lab_date, lab_text,
    completed_90d, no_shows_90d, policy_status,
    -- format gives null as soon as one argument is null.
    format(
        'Patient {}: {}, age {}, state: {} ({}). HRT: {} ({}). '
        || 'Subscription: {} ({}, ${:.0f}/mo, {} months tenure). '
        || '{} Visits last 90 days: {} completed, {} no-shows.',
        patient_token[:8], gender_identity, age_years, state,
        ifnull(policy_status, 'Unknown policy'), hrt_category, hrt_regimen,
        ifnull(subscription_status, 'Unknown'), ifnull(plan_type, 'Unknown'),
        if(isfinite(mrr), if(round(mrr) = 0, 0, round(mrr)), NULL), ifnull(tenure_months, 0),
        if(
            lab_text IS NOT NULL,
            format('Last labs ({}): {}.', latest_lab_date, lab_text),
            'No lab results on file.'
        ),
        ifnull(completed_90d, 0), ifnull(no_shows_90d, 0)
    ) AS rag_context_text
FROM dim_patient
LEFT JOIN current_state_policy USING (state)
LEFT JOIN lab_summaries USING (patient_id_raw)
LEFT JOIN recent_visits USING (patient_id_raw)
