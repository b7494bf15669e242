-- uses: fact_visits
WITH due AS (
    SELECT *, is_no_show::INTEGER AS missed FROM fact_visits
    WHERE (is_completed OR is_no_show) AND visit_date <= DATE '2024-12-31'
)
SELECT
    visit_category, age_band, hrt_category, isodow(visit_date)::INTEGER AS weekday,
    count(*) AS visit_count, sum(missed)::BIGINT AS no_shows, mean(missed) AS no_show_rate,
    mean(missed) / (SELECT nullif(mean(missed), 0) FROM due) AS relative_rate
FROM due
GROUP BY 1, 2, 3, 4
