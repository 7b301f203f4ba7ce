-- uses: prepared, classic_terms
SELECT term, len(string_split(term, ' '))::INT AS n_words, sum(tf)::BIGINT AS occurrences, count(*) AS doc_freq,
       count(*) FILTER (sentiment_id = 0) AS n_negativo,
       count(*) FILTER (sentiment_id = 1) AS n_neutro,
       count(*) FILTER (sentiment_id = 2) AS n_positivo
FROM prepared JOIN classic_terms ON text = text_raw
WHERE split = 'train'
GROUP BY term
