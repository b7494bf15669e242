-- uses: fact_lab_results
WITH used AS (
    SELECT
        test_name, hrt_category, date_trunc('quarter', lab_date)::DATE AS quarter_start,
        is_in_therapeutic_target::INTEGER AS hit
    FROM fact_lab_results
    WHERE therapeutic_target_low IS NOT NULL AND lab_date IS NOT NULL AND patient_token IS NOT NULL
)
SELECT
    test_name, hrt_category, quarter_start,
    count(*) FILTER (age = 0) AS lab_count, mean(hit) FILTER (age = 0) AS target_rate,
    mean(hit) FILTER (age = 3) AS previous_rate,
    mean(hit) FILTER (age BETWEEN 0 AND 9) AS trailing_year_rate
FROM (
    SELECT q.*, hit, date_diff('month', used.quarter_start, q.quarter_start) AS age
    FROM (SELECT DISTINCT test_name, hrt_category, quarter_start FROM used) AS q
    JOIN used USING (test_name, hrt_category)
)
GROUP BY ALL
