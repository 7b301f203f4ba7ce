-- uses: naive_bayes_fits, prepared, classic_terms, cleaned_texts
WITH questions AS (
    SELECT unnest(CASE split WHEN 'train' THEN ['fold_' || (review_id % 5 + 5) % 5] ELSE ['whole', 'words_only'] END)
               AS fit,
           coalesce(text_raw, '') AS text
    FROM prepared
    UNION
    SELECT 'whole', unnest([text, text_raw]) FROM submissions JOIN cleaned_texts USING (text)
    UNION
    SELECT 'merged', text FROM submissions
), idfs AS (
    SELECT *, ln((1 + n) / (1 + doc_freq)) + 1 AS idf FROM naive_bayes_fits
), evidence AS (
    SELECT fit, smoothing_pct, sentiment_id, text,
           sum((1 + ln(tf)) * idf * log_prob) / sqrt(sum(((1 + ln(tf)) * idf) ** 2)) AS evidence
    FROM questions JOIN classic_terms USING (text) JOIN idfs USING (fit, term)
    GROUP BY ALL
), scores AS (
    SELECT fit, smoothing_pct, sentiment_id, text, log_prior + coalesce(evidence, 0) AS score,
           exp(score - max(score) OVER (PARTITION BY fit, smoothing_pct, text)) AS odds
    FROM questions
    JOIN (SELECT DISTINCT fit, smoothing_pct, sentiment_id, log_prior FROM naive_bayes_fits) USING (fit)
    LEFT JOIN evidence USING (fit, smoothing_pct, sentiment_id, text)
)
SELECT fit, smoothing_pct, text, min(sentiment_id) FILTER (odds = 1) AS predicted_id, 1 / sum(odds) AS confidence,
       sum(if(sentiment_id = 0, odds, 0)) / sum(odds) AS p_negativo,
       sum(if(sentiment_id = 1, odds, 0)) / sum(odds) AS p_neutro,
       sum(if(sentiment_id = 2, odds, 0)) / sum(odds) AS p_positivo
FROM scores
GROUP BY fit, smoothing_pct, text
