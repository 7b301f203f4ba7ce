-- uses: prepared, topic_terms
WITH categories AS (
    SELECT product_category, count(*) FILTER (sentiment_id = 0) AS a, count(*) FILTER (sentiment_id != 0) AS b
    FROM prepared
    GROUP BY ALL
), counts AS (
    SELECT product_category, term, count(*) FILTER (sentiment_id = 0) AS negative_reviews,
           count(*) FILTER (sentiment_id != 0) AS other_reviews
    FROM prepared JOIN topic_terms ON text = text_raw
    GROUP BY ALL
)
SELECT product_category,
       (row_number() OVER (PARTITION BY product_category ORDER BY other_reviews * a - negative_reviews * b, term))::INT
           AS term_rank,
       term, negative_reviews, other_reviews, negative_reviews / a - other_reviews / b AS share_gap
FROM counts JOIN categories USING (product_category)
WHERE negative_reviews * b > other_reviews * a
QUALIFY term_rank <= 10
