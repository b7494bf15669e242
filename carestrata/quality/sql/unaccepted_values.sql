-- uses: feed_cells, accepted_lists
SELECT table_name, column_name, value AS bad_value, count(*) AS row_count
FROM feed_cells
JOIN accepted_lists USING (table_name, column_name)
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
