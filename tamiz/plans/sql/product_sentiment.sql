-- uses: classified_submissions, prepared
WITH recent AS (
    SELECT product_id, count(*) AS n_reviews, count(*) FILTER (predicted_id = 0) AS n_negativo,
           count(*) FILTER (predicted_id = 1) AS n_neutro, count(*) FILTER (predicted_id = 2) AS n_positivo,
           n_negativo / n_reviews AS negative_share, avg(confidence) AS mean_confidence,
           avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
    FROM classified_submissions
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT recent.*, count(review_id) AS corpus_reviews, avg((sentiment_id = 0)::INT) AS corpus_negative_share
FROM recent LEFT JOIN prepared USING (product_id)
GROUP BY ALL
