-- uses: dim_patient
SELECT dim_patient.*, ifnull(label, '2+ years') AS tenure_cohort
FROM dim_patient
ASOF LEFT JOIN (
    -- The tenure cohorts, each with the first tenure that no longer belongs to it.
    VALUES (3, '0-3 months'), (6, '3-6 months'), (12, '6-12 months'), (24, '1-2 years')
) AS cohorts (below, label) ON tenure_months < below
