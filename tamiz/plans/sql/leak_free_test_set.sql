-- uses: prepared
SELECT review_id, text_raw, sentiment_id
FROM prepared AS test
WHERE split = 'test'
  AND NOT EXISTS (SELECT 1 FROM prepared AS train WHERE train.split = 'train' AND train.text_raw = test.text_raw)
