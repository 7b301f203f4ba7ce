-- uses: ingest_split_files
SELECT text,
       trim(regexp_replace(regexp_replace(text, '<[^>]+>', ' ', 'g'), '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ')
           AS text_raw,
       regexp_full_match(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]*') AS is_blank,
       len(regexp_extract_all(text_raw, '[^ ]+'))::INT AS n_words,
       length(text_raw)::INT AS n_chars
FROM (SELECT text FROM reviews_raw UNION SELECT text FROM submissions UNION SELECT text FROM ingest_split_files)
