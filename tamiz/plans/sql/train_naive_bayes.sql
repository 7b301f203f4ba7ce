-- uses: naive_bayes_trials
SELECT 'Naive Bayes' AS model, n_reviews AS test_reviews, round(accuracy, 4) AS accuracy,
       round(precision_macro, 4) AS precision_macro, round(recall_macro, 4) AS recall_macro,
       round(f1_macro, 4) AS f1_macro, round(f1_weighted, 4) AS f1_weighted, round(f1s[1], 4) AS f1_negativo,
       round(f1s[2], 4) AS f1_neutro, round(f1s[3], 4) AS f1_positivo, confusion_matrix
FROM naive_bayes_trials
WHERE fit = 'whole' AND smoothing_pct = 100 AND subset = 'kept'
