WITH pieces AS (
    SELECT line_no, string_split(regexp_replace(line, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', ''), ' ') AS piece
    FROM word_vector_lines
), numbers AS (
    SELECT piece[1] AS word, line_no,
           [try_cast(x AS FLOAT) FOR x IN piece[2:]
            IF regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')] AS vector
    FROM pieces
    WHERE len(piece) = 301 AND piece[1] != ''
)
FROM numbers
WHERE len([x FOR x IN vector IF isfinite(x)]) = 300
QUALIFY line_no = max(line_no) OVER (PARTITION BY word)
