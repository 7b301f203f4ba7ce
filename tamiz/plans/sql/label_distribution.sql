WITH ratings AS (
    SELECT 'reviews_raw' AS source, label, label::BIGINT AS step FROM reviews_raw
    UNION ALL
    SELECT 'submissions', stars, stars::BIGINT - 1 FROM (SELECT DISTINCT submission_id, stars FROM submissions)
)
SELECT source, label, count(*) AS n_reviews, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
       if(step BETWEEN 0 AND 4, [0, 0, 1, 2, 2][step + 1], NULL) AS sentiment_id,
       ['NEGATIVO', 'NEUTRO', 'POSITIVO'][sentiment_id + 1] AS sentiment_label
FROM ratings
WHERE label IS NOT NULL
GROUP BY source, label, step
