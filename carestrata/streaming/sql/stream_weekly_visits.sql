SELECT date_trunc('week', date)::DATE AS week_start, status, count(*) AS visit_count
FROM (
    SELECT DISTINCT ON (visit_id) date, status
    FROM clinical_visits
    WHERE visit_id IS NOT NULL
    ORDER BY received_at DESC, date DESC NULLS LAST, status DESC NULLS LAST
)
GROUP BY ALL
