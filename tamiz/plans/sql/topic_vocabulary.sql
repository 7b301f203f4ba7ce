-- uses: prepared, topic_term_totals
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, doc_freq, occurrences
FROM (
    FROM topic_term_totals
    WHERE doc_freq BETWEEN 5 AND 0.90 * (SELECT count(*) FROM prepared WHERE split = 'train')
    ORDER BY occurrences DESC, term
    LIMIT 5000
)
