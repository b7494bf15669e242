-- uses: silver_patients, silver_subscriptions, silver_lab_results, silver_clinical_visits
WITH declared (model, rule, names, accepted) AS (
    VALUES
        ('silver_patients', 'unique', ['patient_token', 'patient_id_raw'], NULL),
        ('silver_patients', 'not_null',
            ['patient_token', 'patient_id_raw', 'state', 'hrt_category', 'age_years'], NULL),
        ('silver_patients', 'accepted_values', ['hrt_category'],
            ['Feminising HRT', 'Masculinising HRT', 'No HRT / Other']),
        ('silver_subscriptions', 'unique', ['subscription_id'], NULL),
        ('silver_subscriptions', 'not_null',
            ['subscription_id', 'patient_id_raw', 'mrr', 'is_churned'], NULL),
        ('silver_lab_results', 'unique', ['lab_id'], NULL),
        ('silver_lab_results', 'not_null', ['lab_id', 'patient_id_raw', 'result_value'], NULL),
        ('silver_clinical_visits', 'unique', ['visit_id'], NULL),
        ('silver_clinical_visits', 'not_null', ['visit_id', 'patient_id_raw'], NULL)
),
rules AS (SELECT model, unnest(names) AS column_name, rule, accepted FROM declared),
cells AS (
    SELECT 'silver_patients' AS model, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_patients)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (patient_token, patient_id_raw, state, hrt_category, age_years)
    )
    UNION ALL
    SELECT 'silver_subscriptions', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_subscriptions)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (subscription_id, patient_id_raw, mrr, is_churned)
    )
    UNION ALL
    SELECT 'silver_lab_results', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_lab_results)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (lab_id, patient_id_raw, result_value))
    UNION ALL
    SELECT 'silver_clinical_visits', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_clinical_visits)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (visit_id, patient_id_raw))
)
SELECT
    model, column_name, rule,
    CASE rule
        WHEN 'unique' THEN count(value) FILTER (n > 1)
        WHEN 'not_null' THEN ifnull(sum(n) FILTER (value IS NULL), 0)::BIGINT
        ELSE count(value) FILTER (NOT list_contains(accepted, value))
    END AS failures,
    failures = 0 AS passed
FROM rules
LEFT JOIN (SELECT model, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
    USING (model, column_name)
GROUP BY model, column_name, rule
