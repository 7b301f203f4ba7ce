-- uses: cleaned_texts
SELECT review_id, split, text_raw, label AS label_original,
       [0, 0, 1, 2, 2][label + 1] AS sentiment_id,
       ['NEGATIVO', 'NEUTRO', 'POSITIVO'][sentiment_id + 1] AS sentiment_label,
       product_id, coalesce(product_category, '') AS product_category, n_words, n_chars
FROM reviews_raw LEFT JOIN cleaned_texts USING (text)
WHERE split IN ('train', 'validation', 'test') AND label BETWEEN 0 AND 4
