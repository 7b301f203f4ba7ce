-- uses: prepared, ingest_split_files, cleaned_texts, duplicate_texts
SELECT text_raw, count(*) FILTER (split = 'train') AS train_reviews, count(*) FILTER (split = 'test') AS test_reviews
FROM (
    SELECT text_raw, split, review_id FROM prepared
    UNION
    SELECT text_raw, split, review_id
    FROM ingest_split_files JOIN cleaned_texts USING (text)
    WHERE label BETWEEN 0 AND 4
)
WHERE text_raw IS NOT NULL AND text_raw NOT IN (SELECT text_raw FROM duplicate_texts WHERE leaked)
GROUP BY text_raw
HAVING train_reviews > 0 AND test_reviews > 0
