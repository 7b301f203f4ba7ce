-- uses: prepared
SELECT split, n_words, count(*) AS n_reviews, avg(n_chars) AS chars_mean, max(n_chars) AS chars_max,
       sum(count(*)) OVER (PARTITION BY split ORDER BY n_words) / sum(count(*)) OVER (PARTITION BY split)
           AS cumulative_share
FROM prepared
WHERE text_raw IS NOT NULL
GROUP BY split, n_words
