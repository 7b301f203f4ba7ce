-- uses: prepared, topic_terms
SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS occurrences
FROM prepared JOIN topic_terms ON text = text_raw
WHERE split = 'train'
GROUP BY term
