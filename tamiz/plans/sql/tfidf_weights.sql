-- uses: prepared, classic_terms, tfidf_vocabulary
SELECT review_id, term, tf::INT AS tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
FROM (
    SELECT review_id, term, tf, (1 + ln(tf)) * idf AS raw
    FROM prepared JOIN classic_terms ON text = text_raw JOIN tfidf_vocabulary USING (term)
)
