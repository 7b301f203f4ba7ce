-- uses: padded_sequences, embedding_matrix
WITH dimensions AS (
    SELECT review_id, unnest(vector)::DOUBLE AS value, unnest(range(300)) AS dimension
    FROM (SELECT review_id, unnest(ids) AS idx FROM padded_sequences) JOIN embedding_matrix USING (idx)
    WHERE found
), means AS (
    SELECT review_id, max(n) AS n_vectors, list(mean ORDER BY dimension) AS vector
    FROM (SELECT review_id, dimension, count(*) AS n, avg(value) AS mean FROM dimensions GROUP BY ALL)
    GROUP BY review_id
)
SELECT review_id, coalesce(n_vectors, 0)::INT AS n_vectors,
       coalesce(vector, list_resize([]::DOUBLE[], 300, 0)) AS vector
FROM padded_sequences LEFT JOIN means USING (review_id)
