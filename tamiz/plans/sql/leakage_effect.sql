-- uses: naive_bayes_trials
SELECT subset, n_reviews, correct, accuracy, f1_macro
FROM naive_bayes_trials
WHERE fit = 'whole' AND smoothing_pct = 100 AND subset IN ('kept', 'leaked', 'all')
