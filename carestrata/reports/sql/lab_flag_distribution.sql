SELECT
    test_name, flag, count(*) AS result_count,
    round(mean(result_value::DOUBLE) FILTER (NOT isnan(result_value)), 2) AS avg_value,
    row_number() OVER (ORDER BY test_name NULLS FIRST, flag NULLS FIRST)::INTEGER AS position
FROM lab_results
GROUP BY test_name, flag
