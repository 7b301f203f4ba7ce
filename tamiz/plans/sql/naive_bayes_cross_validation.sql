-- uses: naive_bayes_trials
SELECT right(fit, 1)::INT AS fold, fit_reviews, n_reviews AS held_reviews, vocabulary_size, accuracy, f1_macro
FROM naive_bayes_trials
WHERE starts_with(fit, 'fold_') AND subset = 'train' AND n_reviews > 0
