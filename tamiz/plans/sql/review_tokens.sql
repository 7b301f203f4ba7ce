-- uses: prepared, neural_tokens
SELECT review_id, split, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS position
FROM prepared JOIN neural_tokens USING (review_id)
