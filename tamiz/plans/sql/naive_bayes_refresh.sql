-- uses: naive_bayes_fits, tfidf_vocabulary
SELECT sentiment_id, term, weight_sum, log_prob, log_prior,
       term NOT IN (SELECT term FROM tfidf_vocabulary) AS is_new_term
FROM naive_bayes_fits
WHERE fit = 'merged' AND term IS NOT NULL
