WITH fields AS (
    SELECT unnest(['review_id', 'text', 'label', 'split', 'product_id', 'product_category']) AS column_name,
           unnest([review_id::TEXT, text, label::TEXT, split, product_id::TEXT, product_category]) AS value
    FROM reviews_raw
)
SELECT coalesce(column_name, 'total') AS column_name,
       (SELECT count(*) FROM reviews_raw) AS n_rows,
       count(fields.column_name) FILTER (value IS NULL) AS n_nulls,
       count(*) FILTER (regexp_full_match(value, '[\t-\r\x1c-\x1f\x{85}\p{Z}]*')) AS n_blank
FROM (DESCRIBE reviews_raw) AS declared LEFT JOIN fields USING (column_name)
GROUP BY ROLLUP (declared.column_name)
