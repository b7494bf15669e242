-- uses: mrr_summary
SELECT ifnull(sum(total_mrr), 0) AS active_mrr, 12 * active_mrr AS annualised_arr
FROM mrr_summary
WHERE status = 'Active'
