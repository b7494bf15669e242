SELECT state, policy_status, restriction_type FROM state_policy WHERE expiry_date IS NULL
