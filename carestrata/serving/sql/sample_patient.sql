-- uses: patient_context_mart
SELECT patient_token, min(rag_context_text) AS rag_context_text
FROM patient_context_mart
WHERE hrt_category = 'Feminising HRT' AND subscription_status = 'Active'
GROUP BY patient_token
ORDER BY patient_token
LIMIT 1
