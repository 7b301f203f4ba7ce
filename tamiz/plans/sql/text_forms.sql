-- uses: cleaned_texts
WITH lowered AS (
    -- lower() lacks the two context rules of full case mapping: dotted I and final sigma.
    SELECT text,
           lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{Lu}|\p{Ll})Σ($|\PL)', '\1ς\2', 'g')) AS small
    FROM (SELECT text FROM cleaned_texts UNION SELECT text_raw FROM cleaned_texts)
), marked AS (
    SELECT *, array_to_string([
        if(piece IN ('no', 'nunca', 'ni', 'sin', 'tampoco', 'jamás', 'nada', 'nadie'), '_' || piece, piece)
        FOR piece IN regexp_extract_all(small, '[\pL\pN_]+|[^\pL\pN_]+')
    ], '') AS with_marks
    FROM lowered
)
SELECT text,
       trim(regexp_replace(with_marks, '[^a-záéíóúüñ_]+', ' ', 'g'), ' ') AS text_classic,
       [word FOR word IN string_split(text_classic, ' ') IF length(word) > 1] AS classic_words,
       [word FOR word IN regexp_extract_all(small, '[a-záéíóúüñ]+') IF length(word) > 2 AND word NOT IN stop]
           AS topic_words,
       regexp_replace(small, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS text_neural,
       regexp_extract_all(text_neural, '[^ \t\n!-&(-/:-@\[-`{-~]+') AS tokens
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM marked)
