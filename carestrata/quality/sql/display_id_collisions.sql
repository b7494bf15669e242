-- uses: silver_patients
SELECT
    patient_token, patient_token[:8] AS display_id, max(sharing) AS patients_sharing,
    (min(n) FILTER (sharing = 1))::INTEGER AS safe_length
FROM (
    SELECT patient_token, n, count(*) OVER (PARTITION BY patient_token[:n]) AS sharing
    FROM (SELECT DISTINCT patient_token, unnest(range(8, 65)) AS n FROM silver_patients)
)
GROUP BY patient_token
HAVING patients_sharing > 1
