SELECT
    *,
    effective_date AS valid_from,
    coalesce(expiry_date, DATE '9999-12-31') AS valid_to,
    expiry_date IS NULL AS is_current
FROM state_policy
