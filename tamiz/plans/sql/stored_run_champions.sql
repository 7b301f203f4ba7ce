-- uses: stored_metrics
SELECT run_name,
       CASE WHEN f1_macro_nb >= f1_macro_gru THEN 'Naive Bayes'
            WHEN f1_macro_nb < f1_macro_gru THEN 'GRU' END AS champion,
       f1_macro_nb, f1_macro_gru
FROM (
    SELECT run_name, max(f1_macro) FILTER (model = 'Naive Bayes') AS f1_macro_nb,
           max(f1_macro) FILTER (model = 'GRU') AS f1_macro_gru
    FROM stored_metrics
    GROUP BY run_name
)
