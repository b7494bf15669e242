WITH asked AS (
    SELECT question_id, embedding::DOUBLE[] AS q FROM questions
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
),
held AS (
    SELECT passage_id, embedding::DOUBLE[] AS p FROM guideline_passages
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
)
SELECT question_id, place::INTEGER AS hit_rank, hit.passage_id, hit.distance
FROM (
    SELECT question_id, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
    FROM (
        SELECT question_id, (
            SELECT min({'distance': list_distance(p, q) ** 2, 'passage_id': passage_id}, 4)
            FROM held
        ) AS hits
        FROM asked
    )
)
