-- uses: classified_submissions
SELECT product_category,
       (row_number() OVER (PARTITION BY product_category ORDER BY n_negativo DESC, n_reviews, product_id))::INT
           AS product_rank,
       product_id, n_reviews, n_negativo, n_negativo / n_reviews AS negative_share
FROM (
    SELECT product_category, product_id, count(*) AS n_reviews, count(*) FILTER (predicted_id = 0) AS n_negativo
    FROM classified_submissions
    GROUP BY ALL
)
WHERE product_id IS NOT NULL AND n_negativo > 0
QUALIFY product_rank <= 10
