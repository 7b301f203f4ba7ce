-- uses: naive_bayes_fits, classic_terms, cleaned_texts
WITH model AS (
    SELECT *, ln((1 + n) / (1 + doc_freq)) + 1 AS idf FROM naive_bayes_fits WHERE fit = 'whole' AND smoothing_pct = 100
), readable AS (
    SELECT DISTINCT submission_id, text FROM submissions JOIN cleaned_texts USING (text) WHERE NOT is_blank
), evidence AS (
    SELECT submission_id, term, sentiment_id, priors.log_prior, (1 + ln(tf)) * idf AS raw,
           raw * log_prob / sqrt(sum(raw * raw) OVER (PARTITION BY submission_id, sentiment_id)) AS part
    FROM readable
    LEFT JOIN classic_terms USING (text)
    CROSS JOIN (SELECT DISTINCT sentiment_id, log_prior FROM model) AS priors
    LEFT JOIN model USING (term, sentiment_id)
), scores AS (
    SELECT submission_id, sentiment_id, log_prior, log_prior + coalesce(sum(part), 0) AS score,
           count(part)::INT AS known_terms, (count(term) - count(part))::INT AS unknown_terms
    FROM evidence
    GROUP BY submission_id, sentiment_id, log_prior
), verdicts AS (
    SELECT submission_id, classes[1].id AS predicted_id, classes[2].id AS runner_up_id,
           classes[1].score - classes[2].score AS margin, classes[1].prior - classes[2].prior AS prior_margin,
           known_terms, unknown_terms
    FROM (
        SELECT submission_id, known_terms, unknown_terms,
               list({id: sentiment_id, score: score, prior: log_prior} ORDER BY score DESC, sentiment_id) AS classes
        FROM scores
        GROUP BY ALL
    )
), reasons AS (
    SELECT submission_id, list(term ORDER BY round(gain, 9) DESC, term)[:3] AS terms,
           list(gain ORDER BY round(gain, 9) DESC, term)[:3] AS contributions
    FROM (
        SELECT submission_id, term,
               sum(part) FILTER (sentiment_id = predicted_id) - sum(part) FILTER (sentiment_id = runner_up_id) AS gain
        FROM evidence JOIN verdicts USING (submission_id)
        GROUP BY ALL
    )
    WHERE round(gain, 9) > 0
    GROUP BY ALL
)
SELECT verdicts.*, coalesce(terms, []) AS terms, coalesce(contributions, []) AS contributions
FROM verdicts LEFT JOIN reasons USING (submission_id)
