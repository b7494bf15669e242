-- uses: clinical_dashboard, lab_trends, subscription_health
SELECT
    'vw_clinical_dashboard' AS view_name, count(*) AS row_count, 23 AS column_count,
    count(*) FILTER (has_out_of_range_lab) AS headline
FROM clinical_dashboard
UNION ALL
SELECT 'vw_lab_trends', count(*), 19, ifnull(sum(in_target_count), 0)::BIGINT FROM lab_trends
UNION ALL
SELECT 'vw_subscription_health', count(*), 15, ifnull(sum(churned_count), 0)::BIGINT
FROM subscription_health
