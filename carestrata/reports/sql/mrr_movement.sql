-- uses: begun_subscriptions
WITH months AS (
    SELECT unnest(range(min(first_month), DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM begun_subscriptions
)
SELECT
    month_start,
    count(*) FILTER (starts) AS started, sum(if(starts, amount, 0)) AS new_mrr,
    count(*) FILTER (stops) AS ended, sum(if(stops, amount, 0)) AS lost_mrr,
    count(*) FILTER (runs) AS open_count, sum(if(runs, amount, 0)) AS closing_mrr
FROM (
    SELECT
        month_start, amount, first_month = month_start AS starts,
        end_date BETWEEN month_start AND last_day(month_start) AS stops,
        (end_date <= last_day(month_start)) IS NOT TRUE AS runs
    FROM months
    JOIN begun_subscriptions ON first_month <= month_start
)
GROUP BY month_start
