-- uses: prepared, review_tokens, token_index
WITH encoded AS (
    SELECT review_id, list(if(in_use, idx, 1) ORDER BY position) AS all_ids
    FROM review_tokens LEFT JOIN token_index USING (word)
    GROUP BY review_id
)
SELECT review_id, split, sentiment_id, list_resize(coalesce(all_ids, []), 72, 0) AS ids,
       coalesce(len(all_ids), 0)::INT AS n_tokens
FROM prepared LEFT JOIN encoded USING (review_id)
