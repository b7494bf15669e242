-- uses: nearest_passages
SELECT
    source, page, count(DISTINCT passage_id) AS passage_count, count(question_id) AS hit_count,
    count(*) FILTER (hit_rank = 1) AS top_hit_count, count(DISTINCT question_id) AS question_count,
    mean(distance) AS mean_distance
FROM guideline_passages
LEFT JOIN nearest_passages USING (passage_id)
GROUP BY ALL
