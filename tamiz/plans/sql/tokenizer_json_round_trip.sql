-- uses: text_forms, token_index
WITH sent AS (
    SELECT DISTINCT submission_id, text FROM submissions
), words AS (
    SELECT submission_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS position
    FROM sent JOIN text_forms USING (text)
), encoded AS (
    SELECT submission_id, list(if(idx < 10000, idx, 1) ORDER BY position) AS all_ids, count(*) - count(idx) AS unseen
    FROM words LEFT JOIN token_index USING (word)
    GROUP BY submission_id
)
SELECT submission_id, list_resize(coalesce(all_ids, []), 35, 0) AS ids, coalesce(len(all_ids), 0)::INT AS n_tokens,
       coalesce(unseen, 0)::INT AS unseen_tokens
FROM sent LEFT JOIN encoded USING (submission_id)
