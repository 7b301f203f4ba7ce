-- uses: classified_submissions
WITH days AS (
    SELECT product_category, (submitted_at AT TIME ZONE 'UTC')::DATE AS submitted_day, count(*) AS n_reviews,
           count(*) FILTER (predicted_id = 0) AS n_negativo, count(*) FILTER (predicted_id = 1) AS n_neutro,
           count(*) FILTER (predicted_id = 2) AS n_positivo
    FROM classified_submissions
    WHERE submitted_at IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, today.n_negativo / today.n_reviews AS negative_share,
       coalesce(sum(earlier.n_reviews), 0)::BIGINT AS prior_reviews,
       sum(earlier.n_negativo) / sum(earlier.n_reviews) AS prior_negative_share
FROM days AS today LEFT JOIN days AS earlier
  ON earlier.product_category = today.product_category AND today.submitted_day - earlier.submitted_day BETWEEN 1 AND 7
GROUP BY ALL
