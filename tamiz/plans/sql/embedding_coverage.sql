-- uses: token_index, embedding_matrix
SELECT least(count(*), 20000) AS vocabulary_words, count(*) FILTER (found) AS found_words,
       100 * found_words / vocabulary_words AS coverage_pct,
       100 * sum(if(found, cnt, 0)) / greatest(sum(cnt), 1) AS token_coverage_pct
FROM token_index LEFT JOIN embedding_matrix USING (idx)
