-- uses: silver_lab_results
SELECT
    test_name, unit, period, count(DISTINCT patient_id_raw) AS patients,
    list(result_value) AS result_values
FROM (
    SELECT *, unnest([y || '-Q' || quarter(lab_date), y, 'all']) AS period
    FROM (SELECT *, year(lab_date)::VARCHAR AS y FROM silver_lab_results)
    WHERE lab_date IS NOT NULL AND isfinite(result_value)
)
GROUP BY ALL
