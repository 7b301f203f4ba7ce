WITH named AS (
    SELECT regexp_replace(file_path, '/[^/]*$', '') AS run_name,
           CASE WHEN suffix(file_path, '/naive_bayes_metrics.json') THEN 'Naive Bayes'
                WHEN suffix(file_path, '/gru_metrics.json') THEN 'GRU' END AS model,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body, 'f1_macro') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN body::JSON END AS record
    FROM metric_files
), extracted AS (
    SELECT *, [
        if(json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL)
        FOR value IN json_extract(record, [
            '$.accuracy', '$.precision_macro', '$.recall_macro', '$.f1_macro', '$.f1_weighted',
            '$.f1_per_class.NEGATIVO', '$.f1_per_class.NEUTRO', '$.f1_per_class.POSITIVO', '$.inference_time_s'
        ])
    ] AS number
    FROM named
    WHERE model IS NOT NULL
)
SELECT run_name, model, record IS NOT NULL AS usable, number[1] AS accuracy, number[2] AS precision_macro,
       number[3] AS recall_macro, number[4] AS f1_macro, number[5] AS f1_weighted, number[6] AS f1_negativo,
       number[7] AS f1_neutro, number[8] AS f1_positivo, number[9] AS inference_time_s,
       if(regexp_full_match((record -> 'confusion_matrix')::TEXT, '\[([\[\],\d-]|null)*\]'),
          try_cast(record -> 'confusion_matrix' AS BIGINT[][]), NULL) AS confusion_matrix,
       if(json_type(record, 'training_epochs') LIKE '%BIGINT', try_cast(record ->> 'training_epochs' AS INT), NULL)
           AS training_epochs
FROM extracted
