-- uses: prepared
SELECT coalesce(split, 'completo') AS split,
       count(*) AS n_rows,
       count(*) FILTER (text_raw IS NULL) AS null_texts,
       count(*) FILTER (text_raw = '') AS empty_texts,
       count(*) - count(DISTINCT [text_raw]) AS duplicates,
       count(*) FILTER (sentiment_id = 0) AS n_negativo,
       count(*) FILTER (sentiment_id = 1) AS n_neutro,
       count(*) FILTER (sentiment_id = 2) AS n_positivo,
       avg(n_words) AS words_mean,
       quantile_cont(n_words::DOUBLE, 0.5) AS words_median,
       floor(quantile_cont(n_words::DOUBLE, 0.75) + 1e-6)::INT AS p75_words,
       floor(quantile_cont(n_words::DOUBLE, 0.95) + 1e-6)::INT AS p95_words,
       max(n_words) AS words_max,
       avg(n_chars) AS chars_mean,
       max(n_chars) AS chars_max,
       min(label_original) || '-' || max(label_original) AS label_range
FROM prepared
GROUP BY ROLLUP (prepared.split)
