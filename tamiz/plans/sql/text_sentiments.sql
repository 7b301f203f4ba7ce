-- uses: naive_bayes_answers
SELECT * EXCLUDE (fit, smoothing_pct) FROM naive_bayes_answers WHERE fit = 'whole' AND smoothing_pct = 100
