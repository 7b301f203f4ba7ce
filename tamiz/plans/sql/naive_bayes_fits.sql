-- uses: prepared, classic_terms, merge_deliveries, cleaned_texts
WITH train AS (FROM prepared WHERE split = 'train'), members AS (
    SELECT unnest(['whole', 'words_only'] || ['fold_' || f FOR f IN range(5) IF f != (review_id % 5 + 5) % 5]) AS fit,
           review_id, sentiment_id, text_raw
    FROM train
    UNION ALL
    SELECT 'merged', review_id, [0, 0, 1, 2, 2][label + 1], text_raw
    FROM merge_deliveries LEFT JOIN cleaned_texts USING (text)
    WHERE split = 'train' AND label BETWEEN 0 AND 4
), counted AS (
    SELECT fit, review_id, sentiment_id, term, tf, n, count(*) OVER (PARTITION BY fit, term) AS doc_freq
    FROM (SELECT *, count(*) OVER (PARTITION BY fit) AS n FROM members) JOIN classic_terms ON text = text_raw
    WHERE fit != 'words_only' OR NOT contains(term, ' ')
), weights AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY fit, review_id)) AS weight
    FROM (
        SELECT *, (1 + ln(tf)) * (ln((1 + n) / (1 + doc_freq)) + 1) AS raw
        FROM counted
        WHERE doc_freq BETWEEN 2 AND 0.95 * n
    )
), priors AS (
    SELECT fit, sentiment_id, (sum(count(*)) OVER (PARTITION BY fit))::BIGINT AS n, ln(count(*) / n) AS log_prior
    FROM members
    GROUP BY fit, sentiment_id
), sums AS (
    SELECT priors.*, term, doc_freq, sum(if(weights.sentiment_id = priors.sentiment_id, weight, 0)) AS weight_sum
    FROM priors LEFT JOIN weights USING (fit)
    GROUP BY ALL
)
SELECT *, count(term) OVER class AS vocabulary_size,
       ln((weight_sum + smoothing_pct / 100) / (sum(weight_sum + smoothing_pct / 100) OVER class)) AS log_prob
FROM (SELECT *, unnest(if(fit IN ('whole', 'words_only'), [1, 10, 100], [100])) AS smoothing_pct FROM sums)
WINDOW class AS (PARTITION BY fit, smoothing_pct, sentiment_id)
