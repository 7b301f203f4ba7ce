-- uses: naive_bayes_fits
SELECT sentiment_id, term, weight_sum, log_prob, log_prior
FROM naive_bayes_fits
WHERE fit = 'whole' AND smoothing_pct = 100 AND term IS NOT NULL
