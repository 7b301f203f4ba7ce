-- uses: prepared
SELECT min(review_id) AS first_review_id, text_raw, count(*) AS copies,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'validation') AS n_validation,
       count(*) FILTER (split = 'test') AS n_test,
       count(DISTINCT sentiment_id)::INT AS n_classes,
       n_train > 0 AND n_test > 0 AS leaked
FROM prepared
WHERE text_raw IS NOT NULL
GROUP BY text_raw
HAVING copies > 1
