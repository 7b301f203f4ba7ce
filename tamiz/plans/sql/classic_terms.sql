-- uses: text_forms
SELECT text, term, count(*) AS tf
FROM (
    SELECT text, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM (SELECT text, classic_words AS words FROM text_forms)
)
GROUP BY ALL
