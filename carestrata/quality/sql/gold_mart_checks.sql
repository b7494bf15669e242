-- uses: dim_patient, fact_lab_results, fact_visits, dim_state_policy, patient_context_mart
WITH declared (model, rule, names, accepted) AS (
    VALUES
        ('dim_patient', 'unique', ['patient_token', 'patient_id_raw'], NULL),
        ('dim_patient', 'not_null',
            ['patient_token', 'patient_id_raw', 'state', 'gender_identity'], NULL),
        ('dim_patient', 'accepted_values', ['hrt_category'],
            ['Feminising HRT', 'Masculinising HRT', 'No HRT / Other']),
        ('fact_lab_results', 'unique', ['lab_id'], NULL),
        ('fact_lab_results', 'not_null', ['lab_id', 'patient_token', 'result_value'], NULL),
        ('fact_lab_results', 'accepted_values', ['flag'], ['Normal', 'High', 'Low']),
        ('fact_visits', 'unique', ['visit_id'], NULL),
        ('fact_visits', 'not_null', ['visit_id', 'patient_token'], NULL),
        ('dim_state_policy', 'not_null', ['state'], NULL),
        ('dim_state_policy', 'accepted_values', ['policy_status'],
            ['Protected', 'Neutral', 'Restricted']),
        ('patient_context_mart', 'unique', ['patient_token'], NULL),
        ('patient_context_mart', 'not_null', ['patient_token', 'rag_context_text', 'state'], NULL)
),
rules AS (SELECT model, unnest(names) AS column_name, rule, accepted FROM declared),
cells AS (
    SELECT 'dim_patient' AS model, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_patient)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (patient_token, patient_id_raw, state, gender_identity, hrt_category)
    )
    UNION ALL
    SELECT 'fact_lab_results', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_lab_results)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (lab_id, patient_token, result_value, flag))
    UNION ALL
    SELECT 'fact_visits', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_visits)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (visit_id, patient_token))
    UNION ALL
    SELECT 'dim_state_policy', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_state_policy)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (state, policy_status))
    UNION ALL
    SELECT 'patient_context_mart', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM patient_context_mart)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (patient_token, rag_context_text, state))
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
