-- uses: cleaned_texts, text_sentiments
SELECT * REPLACE (coalesce(product_category, '') AS product_category)
FROM (SELECT DISTINCT * FROM submissions) JOIN cleaned_texts USING (text) JOIN text_sentiments USING (text)
WHERE NOT is_blank
