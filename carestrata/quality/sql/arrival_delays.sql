WITH arrivals AS (
    SELECT 'lab_results' AS table_name, received_at, received_at::DATE - date AS days
    FROM lab_results
    UNION ALL
    SELECT 'clinical_visits', received_at, received_at::DATE - date FROM clinical_visits
)
SELECT
    table_name, date_trunc('month', received_at)::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER (days IS NULL) AS undated_rows, count(*) FILTER (days < 0) AS advance_rows,
    count(*) FILTER (days > 30) AS late_rows,
    quantile_cont(days::DOUBLE, 0.5) FILTER (days >= 0) AS median_days,
    quantile_cont(days::DOUBLE, 0.99) FILTER (days >= 0) AS p99_days,
    max(days) FILTER (days >= 0) AS max_days
FROM arrivals
GROUP BY ALL
