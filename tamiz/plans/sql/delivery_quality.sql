-- uses: ingest_split_files, cleaned_texts
SELECT file_name, count(*) AS n_lines, count(review_id) AS good_lines, n_lines - good_lines AS bad_lines,
       count(review_id) FILTER (label IS NULL OR label NOT BETWEEN 0 AND 4) AS bad_labels,
       count(review_id) FILTER (coalesce(text_raw, '') = '') AS blank_texts,
       count(DISTINCT review_id) AS distinct_reviews,
       count(DISTINCT review_id) FILTER (review_id IN (SELECT review_id FROM reviews_raw)) AS known_reviews
FROM delivery_lines LEFT JOIN ingest_split_files USING (line_id) LEFT JOIN cleaned_texts USING (text)
GROUP BY file_name
