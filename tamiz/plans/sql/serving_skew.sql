-- uses: classified_submissions, text_sentiments, text_forms
SELECT submission_id, sent.predicted_id AS sent_id, cleaned.predicted_id AS cleaned_id,
       sent.confidence AS sent_confidence, cleaned.confidence AS cleaned_confidence,
       sent_id != cleaned_id AS class_changed
FROM classified_submissions AS sent
JOIN text_sentiments AS cleaned ON cleaned.text = sent.text_raw
JOIN text_forms AS sent_form ON sent_form.text = sent.text
JOIN text_forms AS cleaned_form ON cleaned_form.text = sent.text_raw
WHERE sent_form.text_classic != cleaned_form.text_classic
