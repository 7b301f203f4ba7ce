import numpy as np
import pytest

from tamiz.cluster import create_small_dataframe
from tamiz.models.assessment import build_champion_record, compute_metrics
from tamiz.operators import decisions

# Confusion matrices for two nearly tied models on 1,498 reviews, with their expected metrics:
# accuracy, macro precision, macro recall, macro F1, weighted F1, then per-class F1.
EXPECTED_RESULTS = {
    "Naive Bayes": (
        [[321, 151, 26], [117, 287, 96], [40, 115, 345]],
        [0.6362, 0.6431, 0.6362, 0.6388, 0.6388, 0.6578, 0.5451, 0.7135],
    ),
    "GRU": (
        [[311, 163, 24], [115, 281, 104], [22, 117, 361]],
        [0.6362, 0.6444, 0.6362, 0.6391, 0.6391, 0.6575, 0.5297, 0.7300],
    ),
}


def test_metrics_and_champion_match_expected_results(spark):
    all_metrics = []
    for model, (matrix, expected) in EXPECTED_RESULTS.items():
        rows = [
            (label, predicted)
            for label, predicted in np.ndindex(3, 3)
            for _ in range(matrix[label][predicted])
        ]
        metrics = compute_metrics(
            model,
            create_small_dataframe(spark, rows, "sentiment_id INT, predicted_id INT"),
        )
        overall = [
            metrics[name]
            for name in (
                "accuracy",
                "precision_macro",
                "recall_macro",
                "f1_macro",
                "f1_weighted",
            )
        ]
        assert (
            metrics["confusion_matrix"],
            overall + list(metrics["f1_per_class"].values()),
        ) == (matrix, expected)
        all_metrics.append(metrics)
    scores = {"f1_macro_nb": 0.6388, "f1_macro_gru": 0.6391}
    assert build_champion_record(*all_metrics) == {
        "champion": "GRU",
        **scores,
        "test_reviews": 1498,
    }
    assert (
        build_champion_record(all_metrics[0], all_metrics[1] | {"f1_macro": 0.6388})[
            "champion"
        ]
        == "Naive Bayes"
    )


def test_percentages_round_half_up_as_decimals(spark):
    df = spark.sql(
        """SELECT 1 AS id, string(NULL) AS error, 'POSITIVO' AS sentimiento, 1.0D AS confianza,
            map('NEGATIVO', 0.0005D, 'NEUTRO', 0.0D, 'POSITIVO', 0.1235D) AS probabilidades, '' AS prediccion_nb,
            '' AS prediccion_gru, '' AS champion, 0 AS tema_id, '' AS tema_nombre,
            true AS flag_duda, true AS flag_baja_confianza"""
    )
    formatted = decisions.format_for_display(df, "id").first()
    assert formatted.sentimiento_txt == "POSITIVO (confianza: 100.0%)"
    assert formatted.probs_txt == "  NEGATIVO: 0.1%\n  NEUTRO: 0.0%\n  POSITIVO: 12.4%"
