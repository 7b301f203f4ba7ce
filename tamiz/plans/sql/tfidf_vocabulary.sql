-- uses: prepared, ngram_counts
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, doc_freq, ln((1 + n) / (1 + doc_freq)) + 1 AS idf
FROM (SELECT *, (SELECT count(*) FROM prepared WHERE split = 'train') AS n FROM ngram_counts)
WHERE doc_freq BETWEEN 2 AND 0.95 * n
