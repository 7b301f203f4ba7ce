-- uses: prepared
WITH sizes AS (
    SELECT one_in, count(*) FILTER (split = 'train' AND lot % one_in = 0) AS train_reviews,
           count(*) FILTER (split = 'validation') AS val_reviews,
           -- The challenger averages after 128 steps of 64 reviews.
           ceil(train_reviews / (128 * 64)) AS shards
    FROM (SELECT split, ('0x' || md5(review_id::VARCHAR)[:8])::BIGINT AS lot FROM prepared),
         (SELECT unnest([1, 4, 16]) AS one_in)
    GROUP BY one_in
)
SELECT one_in, train_reviews, val_reviews, round(sqrt(shards))::INT AS rounds, ceil(shards / rounds)::INT AS copies
FROM sizes
WHERE train_reviews > 0
