-- uses: feed_records
-- Every cell of the four feeds as text, with the record that it belongs to.
SELECT table_name, record, cell.key AS column_name, cell.value ->> '$' AS value
FROM feed_records, json_each(record) AS cell
