-- uses: naive_bayes_answers, naive_bayes_fits, prepared, leak_free_test_set
WITH judged AS (
    SELECT fit, smoothing_pct, sentiment_id AS truth, predicted_id,
           unnest(if(split = 'test',
                     ['all', if(review_id IN (SELECT review_id FROM leak_free_test_set), 'kept', 'leaked')],
                     [split])) AS subset
    FROM prepared JOIN naive_bayes_answers ON text = coalesce(text_raw, '')
    WHERE split != 'train' OR fit = 'fold_' || (review_id % 5 + 5) % 5
), trials AS (
    SELECT *, unnest(['train', 'validation', 'all', 'kept', 'leaked']) AS subset
    FROM (SELECT DISTINCT fit, smoothing_pct, n AS fit_reviews, vocabulary_size FROM naive_bayes_fits)
), classes AS (
    SELECT grid.*, count(*) FILTER (truth = c) AS support, count(*) FILTER (predicted_id = c) AS predicted,
           [count(*) FILTER (truth = c AND predicted_id = 0), count(*) FILTER (truth = c AND predicted_id = 1),
            count(*) FILTER (truth = c AND predicted_id = 2)] AS matrix_row,
           matrix_row[c + 1] AS hits, 2 * hits / greatest(support + predicted, 1) AS f1
    FROM (SELECT *, unnest([0, 1, 2]) AS c FROM trials) AS grid LEFT JOIN judged USING (fit, smoothing_pct, subset)
    GROUP BY grid.fit, grid.smoothing_pct, fit_reviews, vocabulary_size, grid.subset, c
)
SELECT fit, smoothing_pct, subset, fit_reviews, vocabulary_size,
       sum(support)::BIGINT AS n_reviews, sum(hits)::BIGINT AS correct,
       sum(hits) / greatest(sum(support), 1) AS accuracy,
       avg(hits / greatest(predicted, 1)) AS precision_macro, avg(hits / greatest(support, 1)) AS recall_macro,
       avg(f1) AS f1_macro, sum(f1 * support) / greatest(sum(support), 1) AS f1_weighted,
       list(f1 ORDER BY c) AS f1s, list(matrix_row ORDER BY c) AS confusion_matrix
FROM classes
GROUP BY ALL
