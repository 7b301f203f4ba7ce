-- uses: review_tokens
SELECT *, idx < 20000 AS in_use
FROM (
    SELECT '<OOV>' AS word, 1 AS idx, 0::BIGINT AS cnt
    UNION ALL
    SELECT word, (1 + row_number() OVER (ORDER BY count(*) DESC, min([review_id, position])))::INT, count(*)
    FROM review_tokens
    WHERE split = 'train'
    GROUP BY word
)
