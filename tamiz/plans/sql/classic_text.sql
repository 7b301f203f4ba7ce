-- uses: prepared, text_forms
SELECT review_id, text_classic FROM prepared LEFT JOIN text_forms ON text = text_raw
