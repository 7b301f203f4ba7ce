-- uses: prepared, review_tokens, token_index
WITH reviews AS (
    SELECT prepared.split, count(word) AS tokens, list(idx) AS ids
    FROM prepared LEFT JOIN review_tokens USING (review_id) LEFT JOIN token_index USING (word)
    GROUP BY review_id, prepared.split
)
SELECT max_vocab_size, max_length, split, count(*) AS n_reviews, sum(tokens)::BIGINT AS n_tokens,
       sum(tokens - len([idx FOR idx IN ids IF idx < max_vocab_size]))::BIGINT AS unknown_tokens,
       count(*) FILTER (tokens > max_length) AS cut_reviews,
       sum(greatest(tokens - max_length, 0))::BIGINT AS cut_tokens,
       sum(greatest(max_length - tokens, 0))::BIGINT AS padding_slots
FROM (SELECT *, unnest([10000, 20000]) AS max_vocab_size, unnest([35, 72]) AS max_length FROM reviews)
GROUP BY ALL
