-- uses: fact_lab_results
SELECT
    lab_quarter_start, lab_year, lab_quarter AS lab_quarter_num,
    test_name, unit, hrt_category, state,
    count(*) AS lab_count, count(DISTINCT patient_token) AS unique_patients,
    mean(x) AS avg_result_value, min(x) AS min_result_value, max(x) AS max_result_value,
    -- The spread of values that include infinity is not a number.
    if(isinf(max(x)) AND count(*) > 1, 'NaN'::DOUBLE, stddev_samp(x) FILTER (isfinite(x)))
        AS stddev_result_value,
    count(*) FILTER (is_in_therapeutic_target) AS in_target_count,
    count(*) FILTER (flag = 'Normal') AS normal_count,
    count(*) FILTER (flag = 'High') AS high_count,
    count(*) FILTER (flag = 'Low') AS low_count,
    mean(is_in_therapeutic_target::INTEGER) AS therapeutic_target_rate,
    mean(deviation_from_target_midpoint) AS avg_deviation_from_target
FROM (
    SELECT *, result_value AS x, make_date(lab_year, 3 * lab_quarter - 2, 1) AS lab_quarter_start
    FROM fact_lab_results
)
GROUP BY ALL
