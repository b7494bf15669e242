-- uses: feed_records
SELECT
    table_name, row_id, array_to_string(absent, ',') AS missing_columns,
    len(absent)::INTEGER AS missing_count
FROM (
    SELECT
        *,
        if(table_name = 'subscriptions', ['start_date', 'end_date'], ['hrt_regimen']) AS optional,
        [name FOR name IN json_keys(record)
            IF (record ->> name) IS NULL AND NOT list_contains(optional, name)] AS absent
    FROM feed_records
)
WHERE len(absent) > 0
