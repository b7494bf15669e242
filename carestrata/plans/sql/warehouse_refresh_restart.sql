-- uses: daily_warehouse_refresh
SELECT model, if(layer IN ('bronze', 'silver'), 1, 2) AS attempt, row_count
FROM daily_warehouse_refresh
