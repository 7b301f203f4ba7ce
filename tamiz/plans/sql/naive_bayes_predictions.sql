-- uses: prepared, text_sentiments
SELECT review_id, split, sentiment_id, predicted_id, p_negativo, p_neutro, p_positivo
FROM prepared JOIN text_sentiments ON text = coalesce(text_raw, '')
WHERE split != 'train'
