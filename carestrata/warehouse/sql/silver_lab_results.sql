SELECT
    lab_id, patient_id AS patient_id_raw, date AS lab_date, test_name,
    result_value::DOUBLE AS result_value, unit, flag,
    normal[1]::DOUBLE AS ref_range_low, normal[2]::DOUBLE AS ref_range_high,
    target[1]::DOUBLE AS therapeutic_target_low, target[2]::DOUBLE AS therapeutic_target_high
FROM lab_results
LEFT JOIN (
    -- The normal range and the therapeutic target of each test.
    VALUES
        ('Estradiol', [50, 300], [100, 200]),
        ('Testosterone', [30, 900], [0, 55]),
        ('Hemoglobin', [11.5, 17.5], NULL),
        ('Potassium', [3.5, 5.5], NULL)
) AS bounds (test_name, normal, target) USING (test_name)
WHERE lab_id IS NOT NULL AND patient_id IS NOT NULL
    AND result_value >= 0 AND NOT isnan(result_value)
