-- uses: bronze_checks, silver_checks, gold_mart_checks
WITH sizes (model, layer, row_count) AS (
    SELECT 'bronze_patients', 'bronze', count(*) FROM bronze_patients
    UNION ALL SELECT 'bronze_subscriptions', 'bronze', count(*) FROM bronze_subscriptions
    UNION ALL SELECT 'bronze_lab_results', 'bronze', count(*) FROM bronze_lab_results
    UNION ALL SELECT 'bronze_clinical_visits', 'bronze', count(*) FROM bronze_clinical_visits
    UNION ALL SELECT 'silver_patients', 'silver', count(*) FROM silver_patients
    UNION ALL SELECT 'silver_subscriptions', 'silver', count(*) FROM silver_subscriptions
    UNION ALL SELECT 'silver_lab_results', 'silver', count(*) FROM silver_lab_results
    UNION ALL SELECT 'silver_clinical_visits', 'silver', count(*) FROM silver_clinical_visits
    UNION ALL SELECT 'dim_patient', 'gold', count(*) FROM dim_patient
    UNION ALL SELECT 'dim_state_policy', 'gold', count(*) FROM dim_state_policy
    UNION ALL SELECT 'fact_lab_results', 'gold', count(*) FROM fact_lab_results
    UNION ALL SELECT 'fact_visits', 'gold', count(*) FROM fact_visits
    UNION ALL SELECT 'patient_context_mart', 'mart', count(*) FROM patient_context_mart
)
SELECT
    model, layer, row_count, count(*) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed
FROM sizes
JOIN (FROM bronze_checks UNION ALL FROM silver_checks UNION ALL FROM gold_mart_checks) USING (model)
GROUP BY ALL
