-- uses: ingest_split_files
SELECT review_id, text, label, split, product_id, product_category, line_id,
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN review_id IN (SELECT review_id FROM reviews_raw) THEN 'updated'
            ELSE 'inserted' END AS status
FROM (SELECT * FROM reviews_raw UNION ALL BY NAME SELECT * FROM ingest_split_files)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_id DESC NULLS LAST) = 1
