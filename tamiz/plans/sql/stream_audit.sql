-- uses: cleaned_texts
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, sum(copies)::BIGINT AS n_rows, count(*) AS n_submissions,
       count(*) FILTER (text_raw IS NULL) AS null_texts, count(*) FILTER (text_raw = '') AS empty_texts,
       count(*) - count(DISTINCT [text_raw]) AS duplicates, count(*) FILTER (stars NOT BETWEEN 1 AND 5) AS bad_stars,
       avg(n_words) AS words_mean, max(n_words) AS words_max
FROM (SELECT *, count(*) AS copies FROM submissions GROUP BY ALL) LEFT JOIN cleaned_texts USING (text)
GROUP BY ALL
