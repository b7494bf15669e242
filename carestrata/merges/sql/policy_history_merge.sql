WITH fresh AS (
    SELECT DISTINCT ON (state, observed_on) *
    FROM policy_reports AS r
    WHERE state IS NOT NULL AND policy_status IS NOT NULL AND observed_on IS NOT NULL
        AND NOT EXISTS (
            FROM state_policy AS p WHERE p.state = r.state AND effective_date >= observed_on
        )
    ORDER BY report_id DESC
),
changes AS (
    SELECT r.*
    FROM fresh AS r
    ASOF LEFT JOIN fresh AS e ON r.state = e.state AND r.observed_on > e.observed_on
    WHERE [(r.policy_status, r.restriction_type)] IS DISTINCT FROM if(
        e.state IS NOT NULL,
        [(e.policy_status, e.restriction_type)],
        (
            SELECT list((p.policy_status, p.restriction_type)) FROM state_policy AS p
            WHERE p.state = r.state AND expiry_date IS NULL
        )
    )
),
periods AS (
    SELECT * EXCLUDE (notes), NULL::BIGINT AS report_id FROM state_policy
    UNION ALL
    SELECT state, policy_status, restriction_type, observed_on, NULL, report_id FROM changes
)
SELECT
    state, policy_status, restriction_type, effective_date, closes AS expiry_date,
    closes IS NULL AS is_current, report_id
FROM (
    SELECT *, ifnull(expiry_date, (
        SELECT min(observed_on) - 1 FROM changes AS c
        WHERE c.state = periods.state AND (observed_on <= effective_date) IS NOT TRUE
    )) AS closes
    FROM periods
)
