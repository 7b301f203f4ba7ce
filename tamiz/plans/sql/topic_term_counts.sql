-- uses: prepared, topic_terms, topic_vocabulary
WITH bags AS (
    SELECT text, list(term_id ORDER BY term_id) AS term_ids, list(tf::INT ORDER BY term_id) AS counts,
           sum(tf) AS n_terms
    FROM topic_terms JOIN topic_vocabulary USING (term)
    GROUP BY text
)
SELECT review_id, coalesce(term_ids, []) AS term_ids, coalesce(counts, []) AS counts,
       coalesce(n_terms, 0)::BIGINT AS n_terms
FROM prepared LEFT JOIN bags ON text = text_raw
