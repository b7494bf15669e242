-- uses: silver_clinical_visits
SELECT visit_id, bool_or(is_no_show) AS missed
FROM silver_clinical_visits
WHERE (is_completed OR is_no_show) AND visit_date BETWEEN '2024-07-01' AND '2024-12-31'
GROUP BY visit_id
