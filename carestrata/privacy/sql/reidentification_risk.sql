-- uses: silver_patients
SELECT
    state, count(DISTINCT traits) AS group_count, count(*) AS patient_count,
    count(*) FILTER (alike = 1) AS singled_out, count(*) FILTER (alike < 5) AS at_risk,
    at_risk / patient_count AS at_risk_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY state, traits) AS alike
    FROM (
        SELECT DISTINCT patient_token, state, (gender_identity, age_years, hrt_regimen) AS traits
        FROM silver_patients
    )
)
GROUP BY state
