-- uses: prepared, cleaned_texts
SELECT 'reviews_raw' AS source, review_id AS source_id, split, text_raw, label_original, sentiment_id, sentiment_label
FROM prepared
UNION ALL
SELECT DISTINCT 'submissions', submission_id, 'train', text_raw, stars, [0, 0, 1, 2, 2][stars],
       ['NEGATIVO', 'NEGATIVO', 'NEUTRO', 'POSITIVO', 'POSITIVO'][stars]
FROM submissions LEFT JOIN cleaned_texts USING (text)
ANTI JOIN (SELECT text_raw FROM prepared WHERE split = 'test') USING (text_raw)
WHERE stars BETWEEN 1 AND 5
