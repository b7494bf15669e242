-- uses: feed_cells, accepted_lists
WITH required (table_name, names) AS (
    VALUES
        ('patients',
            ['patient_id', 'state', 'gender_identity', 'birth_date', 'start_date', 'is_active']),
        ('subscriptions', ['subscription_id', 'patient_id', 'plan_type', 'status', 'mrr']),
        ('lab_results',
            ['lab_id', 'patient_id', 'date', 'test_name', 'result_value', 'unit', 'flag']),
        ('clinical_visits',
            ['visit_id', 'patient_id', 'provider_id', 'date', 'visit_type', 'status'])
),
rules (model, column_name, rule, accepted) AS (
    SELECT 'bronze_' || table_name, column_name, 'accepted_values', accepted FROM accepted_lists
    UNION ALL SELECT 'bronze_' || table_name, names[1], 'unique', NULL FROM required
    UNION ALL SELECT 'bronze_' || table_name, unnest(names), 'not_null', NULL FROM required
),
cells AS (SELECT 'bronze_' || table_name AS model, column_name, value FROM feed_cells)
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
