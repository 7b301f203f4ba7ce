-- uses: prepared, ngram_counts, topic_term_totals, token_index, tfidf_vocabulary, topic_vocabulary
WITH train AS (SELECT count(*) FROM prepared WHERE split = 'train'), branches AS (
    SELECT 'classic' AS branch, count(*) AS n_seen, count(*) FILTER (doc_freq < 2) AS n_rare,
           count(*) FILTER (doc_freq >= 2 AND doc_freq > 0.95 * (FROM train)) AS n_common,
           (SELECT count(*) FROM tfidf_vocabulary) AS n_kept
    FROM ngram_counts
    UNION ALL
    SELECT 'topic', count(*), count(*) FILTER (doc_freq < 5),
           count(*) FILTER (doc_freq >= 5 AND doc_freq > 0.90 * (FROM train)), (SELECT count(*) FROM topic_vocabulary)
    FROM topic_term_totals
    UNION ALL
    SELECT 'neural', count(*), 0, 0, count(*) FILTER (in_use) FROM token_index WHERE idx > 1
)
SELECT branch, n_seen, n_rare, n_common, n_seen - n_rare - n_common - n_kept AS n_over_limit, n_kept FROM branches
