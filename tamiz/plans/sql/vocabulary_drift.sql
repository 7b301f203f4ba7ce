-- uses: text_forms, token_index
WITH arrivals AS (
    SELECT DISTINCT submission_id, text, date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM submissions
), words AS (
    SELECT month_start, word, idx, count(*) AS n
    FROM (SELECT month_start, unnest(tokens) AS word FROM arrivals JOIN text_forms USING (text))
    LEFT JOIN token_index USING (word)
    GROUP BY ALL
)
SELECT month_start, n_submissions, coalesce(sum(n), 0)::BIGINT AS n_tokens,
       coalesce(sum(n) FILTER (idx IS NULL OR idx >= 20000), 0)::BIGINT AS unknown_tokens,
       coalesce(sum(n) FILTER (idx IS NULL), 0)::BIGINT AS unseen_tokens,
       unknown_tokens / greatest(n_tokens, 1) AS unknown_share,
       coalesce(list(word ORDER BY n DESC, word) FILTER (idx IS NULL AND n > 0), [])[:10] AS top_unseen
FROM (SELECT month_start, count(*) AS n_submissions FROM arrivals GROUP BY ALL) LEFT JOIN words USING (month_start)
GROUP BY month_start, n_submissions
