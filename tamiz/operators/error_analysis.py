"""Error analysis for the two classifiers.

Inputs are prepared reviews with both models' probabilities, `p_nb` and `p_gru`, and predicted
classes, `nb_id` and `gru_id`.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize, create_small_dataframe
from tamiz.functions import metrics, text
from tamiz.functions.classes import is_low_confidence
from tamiz.operators.corpus import category_or_empty
from tamiz.operators.decisions import short_name
from tamiz.operators.evaluation import champion
from tamiz.settings import PUBLISHED_DECIMALS

_MODELS = ("nb", "gru")


def _confusion_matrix_exprs(count: str = "1") -> list[str]:
    return [
        f"{metrics.confusion_matrix('sentiment_id', f'{model}_id', count)} AS {model}"
        for model in _MODELS
    ]


def _champion_expr() -> str:
    return champion(
        *(
            f"round({metrics.f1_macro(model)}, {PUBLISHED_DECIMALS})"
            for model in _MODELS
        )
    )


def metrics_by_category(scored: DataFrame) -> DataFrame:
    """Compute both models' accuracy and F1, and select the champion, per product category."""
    metric_fns = {
        "accuracy": metrics.accuracy,
        "f1_macro": metrics.f1_macro,
        "f1_weighted": metrics.f1_weighted,
    }
    return (
        scored.groupBy(category_or_empty())
        .agg(*map(F.expr, _confusion_matrix_exprs()))
        .selectExpr(
            "product_category",
            f"{metrics.total('nb')} AS n_reviews",
            *(
                f"{metric_fn(model)} AS {name}_{model}"
                for name, metric_fn in metric_fns.items()
                for model in _MODELS
            ),
            f"{_champion_expr()} AS champion",
        )
    )


def errors_by_flags(scored: DataFrame) -> DataFrame:
    """Count errors for each combination of the disagreement and low-confidence flags, including empty ones.

    The champion is selected on these same reviews. A single scan aggregates them into counts of the 108
    possible outcomes, from which both the champion and its flags are derived.
    """
    low_confidence_cols = (
        is_low_confidence(f"p_{model}").alias(f"{model}_unsure") for model in _MODELS
    )
    outcomes = materialize(
        scored.groupBy("sentiment_id", "nb_id", "gru_id", *low_confidence_cols).count()
    )
    best_model = short_name(
        outcomes.selectExpr(*_confusion_matrix_exprs("count"))
        .selectExpr(_champion_expr())
        .first()[0]
    )
    conditions = {
        "n_reviews": "count > 0",
        "nb_errors": "nb_id != sentiment_id",
        "gru_errors": "gru_id != sentiment_id",
        "champion_errors": f"{best_model}_id != sentiment_id",
        "both_wrong": "sentiment_id NOT IN (nb_id, gru_id)",
    }
    combinations = product((False, True), repeat=2)
    flag_grid = create_small_dataframe(
        scored.sparkSession,
        combinations,
        "flag_duda BOOLEAN, flag_baja_confianza BOOLEAN",
    )
    return (
        outcomes.selectExpr(
            "*",
            "nb_id != gru_id AS flag_duda",
            f"{best_model}_unsure AS flag_baja_confianza",
        )
        .unionByName(flag_grid, allowMissingColumns=True)
        .groupBy(flag_grid.columns)
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .selectExpr(
            "*", f"{metrics.safe_divide('champion_errors', 'n_reviews')} AS error_rate"
        )
    )


def errors_by_slice(scored: DataFrame) -> DataFrame:
    """Count errors and disagreements per slice. Each review falls in one length, one negation and one label slice."""
    slices = """map(
        'length', CASE WHEN tokens <= 2 THEN '0-2' WHEN tokens <= 35 THEN '3-35'
                       WHEN tokens <= 72 THEN '36-72' ELSE '73+' END,
        'negation', if(negations < 2, string(negations), '2+'),
        'label', string(label_original))"""
    return (
        scored.withColumn("tokens", F.size(text.neural_tokens("text_raw")))
        .withColumn("negations", text.negation_count("text_raw"))
        .selectExpr("*", f"explode({slices}) AS (slice_kind, slice_name)")
        .groupBy("slice_kind", "slice_name")
        .agg(
            F.count("*").alias("n_reviews"),
            *(
                F.expr(f"count_if({model}_id != sentiment_id) AS {model}_errors")
                for model in _MODELS
            ),
            F.expr("count_if(nb_id != gru_id) AS disagreements"),
        )
    )


def find_suspected_mislabels(scored: DataFrame) -> DataFrame:
    """Return non-empty reviews where both models confidently predict the same class and it differs from the label."""
    is_suspect = F.expr("nb_id = gru_id AND nb_id != sentiment_id AND text_raw != ''")
    return scored.filter(
        is_suspect & ~is_low_confidence("p_nb") & ~is_low_confidence("p_gru")
    ).selectExpr(
        "review_id",
        "split",
        "text_raw",
        "label_original",
        "sentiment_id",
        "nb_id AS predicted_id",
        *(f"array_max(p_{model}) AS confidence_{model}" for model in _MODELS),
    )
