-- uses: token_index, parse_word_vectors
SELECT idx::INT AS idx, word, vector IS NOT NULL AS found, coalesce(vector, list_resize([]::FLOAT[], 300, 0)) AS vector
FROM range(20001) AS ids(idx) LEFT JOIN token_index USING (idx) LEFT JOIN parse_word_vectors USING (word)
