-- uses: selector_entries
SELECT * FROM selector_entries
WHERE gender_identity IN ('Trans Woman', 'Non-binary') AND state IN ('CA', 'CO', 'MA', 'NY', 'TX')
