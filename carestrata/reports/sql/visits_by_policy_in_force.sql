-- uses: fact_visits, dim_state_policy
SELECT
    date_trunc('quarter', visit_date)::DATE AS quarter_start, state,
    ifnull(in_force, 'Unknown policy') AS policy_status, count(*) AS visit_count,
    count(*) FILTER (is_completed) AS completed, count(*) FILTER (is_no_show) AS no_shows,
    count(DISTINCT patient_token) AS patient_count
FROM (
    SELECT *, (
        SELECT first(policy_status ORDER BY valid_from DESC, policy_status DESC NULLS LAST)
        FROM dim_state_policy AS p
        WHERE p.state = v.state AND visit_date BETWEEN valid_from AND valid_to
    ) AS in_force
    FROM fact_visits AS v
    WHERE visit_date IS NOT NULL
)
GROUP BY ALL
