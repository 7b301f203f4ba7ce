-- uses: prepared
WITH strata AS (
    SELECT split, unnest([0, 1, 2]) AS sentiment_id, unnest(['NEGATIVO', 'NEUTRO', 'POSITIVO']) AS sentiment_label
    FROM unnest(['train', 'validation', 'test']) AS splits(split)
), counted AS (
    SELECT strata.*, count(review_id) AS n_reviews
    FROM strata LEFT JOIN prepared USING (split, sentiment_id)
    GROUP BY ALL
)
SELECT counted.*,
       n_reviews / greatest(sum(n_reviews) OVER (PARTITION BY split), 1) AS share,
       coalesce(n, 0)::BIGINT AS n_wanted,
       greatest(n_wanted - n_reviews, 0) AS shortfall
FROM counted LEFT JOIN sample_sizes USING (split, sentiment_id)
