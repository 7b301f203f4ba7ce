-- uses: naive_bayes_trials
SELECT if(fit = 'whole', 2, 1) AS max_ngram, smoothing_pct, vocabulary_size, accuracy, f1_macro,
       row_number() OVER (ORDER BY round(f1_macro, 9) DESC, smoothing_pct DESC, max_ngram DESC) = 1 AS is_best
FROM naive_bayes_trials
WHERE fit IN ('whole', 'words_only') AND subset = 'validation'
