-- uses: nearest_passages
SELECT
    question_id,
    string_agg(
        concat('[Page ', ifnull(page::VARCHAR, '?'), '] ', text), e'\n\n---\n\n' ORDER BY hit_rank
    ) AS guideline_context,
    count(*)::INTEGER AS excerpt_count
FROM nearest_passages
JOIN guideline_passages USING (passage_id)
GROUP BY question_id
