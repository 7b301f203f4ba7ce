-- uses: prepared
WITH train AS (SELECT text_raw FROM prepared WHERE split = 'train' AND text_raw IS NOT NULL)
SELECT (SELECT count(DISTINCT text_raw) FROM train) AS train_texts,
       count(DISTINCT text_raw) AS test_texts,
       count(DISTINCT text_raw) FILTER (leaked) AS shared_texts,
       count(*) FILTER (leaked) AS leaked_test_reviews,
       shared_texts = 0 AS passed
FROM (SELECT text_raw, text_raw IN (FROM train) AS leaked FROM prepared WHERE split = 'test')
