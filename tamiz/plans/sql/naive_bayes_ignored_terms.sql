-- uses: prepared, ngram_counts, classic_terms
WITH sent AS (SELECT DISTINCT submission_id, text FROM submissions), counted AS (
    SELECT term, count(*) AS n_submissions FROM sent JOIN classic_terms USING (text) GROUP BY term
)
SELECT term,
       CASE WHEN doc_freq IS NULL THEN 'unseen'
            WHEN doc_freq < 2 THEN 'rare'
            WHEN doc_freq > 0.95 * (SELECT count(*) FROM prepared WHERE split = 'train') THEN 'common' END AS reason,
       coalesce(doc_freq, 0) AS train_reviews, n_submissions, n_submissions / (SELECT count(*) FROM sent) AS share
FROM counted LEFT JOIN ngram_counts USING (term)
WHERE n_submissions >= 2
  AND (doc_freq BETWEEN 2 AND 0.95 * (SELECT count(*) FROM prepared WHERE split = 'train')) IS NOT TRUE
