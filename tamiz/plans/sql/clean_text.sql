-- uses: cleaned_texts
SELECT review_id, text_raw, n_words, n_chars FROM reviews_raw LEFT JOIN cleaned_texts USING (text)
