WITH objects AS (
    SELECT line_id,
           regexp_extract(file_name, '(^|/)(train|validation|test)\.jsonl$', 2) AS split,
           CASE WHEN json_valid(line) THEN line::JSON END AS record
    FROM delivery_lines
), typed AS (
    SELECT line_id,
           if(json_type(record, 'review_id') LIKE '%BIGINT', try_cast(record ->> 'review_id' AS BIGINT), NULL)
               AS review_id,
           if(json_type(record, 'text') = 'VARCHAR', record ->> 'text', NULL) AS text,
           if(json_type(record, 'label') LIKE '%BIGINT', try_cast(record ->> 'label' AS INT), NULL) AS label,
           split,
           if(json_type(record, 'product_id') LIKE '%BIGINT', try_cast(record ->> 'product_id' AS BIGINT), NULL)
               AS product_id,
           if(json_type(record, 'product_category') = 'VARCHAR', record ->> 'product_category', NULL)
               AS product_category,
           record
    FROM objects
)
SELECT * EXCLUDE (record)
FROM typed
WHERE split != '' AND review_id IS NOT NULL
  AND (text IS NULL) = ((record ->> 'text') IS NULL)
  AND (label IS NULL) = ((record ->> 'label') IS NULL)
  AND (product_id IS NULL) = ((record ->> 'product_id') IS NULL)
  AND (product_category IS NULL) = ((record ->> 'product_category') IS NULL)
