-- uses: selector_entries
SELECT
    row_number() OVER (
        ORDER BY
            patient_token, gender_identity NULLS FIRST, hrt_category, state NULLS FIRST, age_band
    )::INTEGER AS position,
    *
FROM selector_entries
QUALIFY position <= 500
