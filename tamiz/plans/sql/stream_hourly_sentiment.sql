-- uses: classified_submissions
SELECT (submitted_at AT TIME ZONE 'UTC')::DATE AS submitted_day,
       hour(submitted_at AT TIME ZONE 'UTC')::INT AS submitted_hour,
       count(*) FILTER (predicted_id = 0) AS n_negativo, count(*) FILTER (predicted_id = 1) AS n_neutro,
       count(*) FILTER (predicted_id = 2) AS n_positivo, count(*) FILTER (confidence < 0.6) AS n_low_confidence,
       count(*) FILTER (received_at > submitted_at + INTERVAL 1 HOUR) AS n_late
FROM classified_submissions
WHERE submitted_at IS NOT NULL
GROUP BY ALL
