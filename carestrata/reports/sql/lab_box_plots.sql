-- uses: fact_lab_results
SELECT
    * EXCLUDE (xs),
    len([x FOR x IN xs IF x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)]) AS outlier_count
FROM (
    SELECT
        date_trunc('quarter', lab_date)::DATE AS quarter_start, test_name, unit, hrt_category,
        count(*) AS lab_count, min(result_value) AS min_value,
        quantile_cont(result_value, 0.25) AS q1, quantile_cont(result_value, 0.5) AS median,
        quantile_cont(result_value, 0.75) AS q3, max(result_value) AS max_value,
        list(result_value) AS xs
    FROM fact_lab_results
    WHERE lab_date IS NOT NULL AND isfinite(result_value)
    GROUP BY ALL
)
