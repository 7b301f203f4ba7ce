-- uses: prepared, text_forms
SELECT review_id, array_to_string(topic_words, ' ') AS text_lda, coalesce(text_lda, '') = '' AS is_empty
FROM prepared LEFT JOIN text_forms ON text = text_raw
