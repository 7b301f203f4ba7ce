-- uses: naive_bayes_fits, cleaned_texts
WITH sentences AS (
    SELECT submission_id, unnest(regexp_split_to_array(lower(replace(text_raw, 'İ', 'i' || chr(775))), '[.!?;]')) AS small
    FROM (SELECT DISTINCT submission_id, text FROM submissions) JOIN cleaned_texts USING (text)
), marked AS (
    SELECT submission_id, regexp_extract_all(array_to_string([
        if(piece IN ('no', 'nunca', 'ni', 'sin', 'tampoco', 'jamás', 'nada', 'nadie'), '_' || piece, piece)
        FOR piece IN regexp_extract_all(small, '[\pL\pN_]+|[^\pL\pN_]+')
    ], ''), '[a-záéíóúüñ_]+') AS words
    FROM sentences
), clauses AS (
    SELECT submission_id,
           unnest(string_split(array_to_string([if(word IN ('pero', 'aunque'), '|', word) FOR word IN words], ' '), '|'))
               AS clause
    FROM marked
), cues(aspect, words) AS (
    VALUES ('precio', ['precio', 'caro', 'barato', 'dinero', 'euros']),
           ('envío', ['envío', 'envio', 'entrega', 'paquete', 'pedido', 'llegó']),
           ('calidad', ['calidad', 'material', 'acabado', 'funciona'])
), mentions AS (
    SELECT submission_id, aspect, clause FROM clauses JOIN cues ON list_has_any(string_split(clause, ' '), words)
), distinct_clauses AS (
    SELECT DISTINCT clause, [word FOR word IN string_split(clause, ' ') IF length(word) > 1] AS words FROM mentions
), terms AS (
    SELECT clause, term, count(*) AS tf
    FROM (SELECT clause, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
          FROM distinct_clauses)
    GROUP BY ALL
), model AS (
    SELECT *, ln((1 + n) / (1 + doc_freq)) + 1 AS idf FROM naive_bayes_fits WHERE fit = 'whole' AND smoothing_pct = 100
), evidence AS (
    SELECT clause, sentiment_id, sum((1 + ln(tf)) * idf * log_prob) / sqrt(sum(((1 + ln(tf)) * idf) ** 2)) AS evidence
    FROM terms JOIN model USING (term)
    GROUP BY ALL
), answers AS (
    SELECT clause, sentiment_id, exp(log_prior + coalesce(evidence, 0)) AS odds,
           odds / sum(odds) OVER (PARTITION BY clause) AS probability
    FROM (FROM distinct_clauses, (SELECT DISTINCT sentiment_id, log_prior FROM model))
    LEFT JOIN evidence USING (clause, sentiment_id)
), means AS (
    SELECT submission_id, aspect, sentiment_id, count(*)::INT AS n_clauses, avg(probability) AS mean
    FROM mentions JOIN answers USING (clause)
    GROUP BY ALL
)
SELECT submission_id, aspect, n_clauses, first(sentiment_id ORDER BY mean DESC, sentiment_id) AS predicted_id,
       sum(if(sentiment_id = 0, mean, 0)) AS p_negativo, sum(if(sentiment_id = 1, mean, 0)) AS p_neutro,
       sum(if(sentiment_id = 2, mean, 0)) AS p_positivo
FROM means
GROUP BY submission_id, aspect, n_clauses
