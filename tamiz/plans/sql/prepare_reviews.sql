-- uses: prepared
SELECT review_id, split, text_raw, label_original, sentiment_id, sentiment_label FROM prepared
