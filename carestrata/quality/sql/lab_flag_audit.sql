-- uses: silver_lab_results
SELECT *, reported_flag IS NOT DISTINCT FROM computed_flag AS agrees
FROM (
    SELECT
        test_name, unit, flag AS reported_flag,
        if(result_value < ref_range_low, 'Low', if(result_value > ref_range_high, 'High', 'Normal'))
            AS computed_flag,
        count(*) AS result_count, min(result_value) AS min_value, max(result_value) AS max_value
    FROM silver_lab_results
    WHERE ref_range_low IS NOT NULL
    GROUP BY ALL
)
