-- The values that each category column of the feeds may hold.
SELECT * FROM (
    VALUES
        ('subscriptions', 'plan_type', ['Monthly', 'Annual']),
        ('subscriptions', 'status', ['Active', 'Canceled', 'Past Due']),
        ('lab_results', 'test_name', ['Estradiol', 'Testosterone', 'Hemoglobin', 'Potassium']),
        ('lab_results', 'flag', ['Normal', 'High', 'Low']),
        ('clinical_visits', 'visit_type',
            ['Intake', 'Follow-up HRT', 'Mental Health', 'Urgent', 'Lab Review']),
        ('clinical_visits', 'status', ['Completed', 'No-Show', 'Canceled'])
) AS lists (table_name, column_name, accepted)
