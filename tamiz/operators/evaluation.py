"""Classifier evaluation. Reviews are first aggregated into confusion matrices, from which metrics are derived."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import create_small_dataframe
from tamiz.functions import metrics
from tamiz.functions.classes import argmax, class_column_names
from tamiz.functions.reshape import Record, inline_records_sql
from tamiz.settings import (
    CLASS_IDS,
    CLASS_NAMES,
    GRU,
    NAIVE_BAYES,
    PUBLISHED_DECIMALS,
    SEED,
)

# The two unrounded metrics used to compare experiments, as SQL expressions over the `matrix` column.
HEADLINE_METRICS = (
    f"{metrics.accuracy('matrix')} AS accuracy",
    f"{metrics.f1_macro('matrix')} AS f1_macro",
)


def expand_probabilities(classified: DataFrame) -> DataFrame:
    """Replace the `probabilities` column with `predicted_id` and one probability column per class."""
    probability_cols = {
        name: F.col("probabilities")[c]
        for c, name in enumerate(class_column_names("p"))
    }
    return classified.withColumns(
        {"predicted_id": argmax("probabilities"), **probability_cols}
    ).drop("probabilities")


def build_confusion_matrices(
    predictions: DataFrame,
    prediction_cols: Mapping[str, str],
    label: str = "model",
    count: str = "1",
) -> DataFrame:
    """Build one confusion `matrix` row per entry of `prediction_cols`, which maps a name to its prediction column.

    The name goes in the column given by `label`. Each input row is weighted by `count`.
    """
    rows = (
        {
            label: f"'{name}'",
            "matrix": metrics.confusion_matrix("sentiment_id", column, count),
        }
        for name, column in prediction_cols.items()
    )
    return predictions.selectExpr(inline_records_sql(rows))


def summarize_metrics(matrices: DataFrame) -> DataFrame:
    """Compute the rounded, published metrics for each `model` from its `matrix`."""
    metric_exprs = {
        "accuracy": metrics.accuracy("matrix"),
        "precision_macro": metrics.macro_average(metrics.precision, "matrix"),
        "recall_macro": metrics.macro_average(metrics.recall, "matrix"),
        "f1_macro": metrics.f1_macro("matrix"),
        "f1_weighted": metrics.f1_weighted("matrix"),
        **{
            name: metrics.f1("matrix", c)
            for c, name in enumerate(class_column_names("f1"))
        },
    }
    return matrices.selectExpr(
        "model",
        f"{metrics.total('matrix')} AS test_reviews",
        *(
            f"round({expr}, {PUBLISHED_DECIMALS}) AS {name}"
            for name, expr in metric_exprs.items()
        ),
        "matrix AS confusion_matrix",
    )


def cells(matrices: DataFrame) -> DataFrame:
    """Explode each `matrix` into nine rows with the count and share of the true class, including empty cells."""

    def build_cell_record(true_id: int, predicted_id: int) -> Record:
        count = f"matrix[{true_id}][{predicted_id}]"
        row_share = metrics.safe_divide(count, metrics.support("matrix", true_id))
        return {
            "true_id": true_id,
            "predicted_id": predicted_id,
            "n_reviews": count,
            "row_share": row_share,
        }

    return matrices.selectExpr(
        "*",
        inline_records_sql(
            build_cell_record(t, p) for t in CLASS_IDS for p in CLASS_IDS
        ),
    ).drop("matrix")


def class_report(matrices: DataFrame) -> DataFrame:
    """Explode each `matrix` into one row per class, with its counts, precision, recall and F1."""
    rows = (
        {
            "sentiment_id": c,
            "sentiment_label": f"'{CLASS_NAMES[c]}'",
            "support": metrics.support("matrix", c),
            "predicted": metrics.predicted("matrix", c),
            "correct": metrics.true_positives("matrix", c),
            "class_precision": metrics.precision("matrix", c),
            "class_recall": metrics.recall("matrix", c),
            "f1": metrics.f1("matrix", c),
        }
        for c in CLASS_IDS
    )
    return matrices.selectExpr("*", inline_records_sql(rows)).drop("matrix")


def champion(f1_naive_bayes: str, f1_gru: str) -> str:
    """Return SQL for the better model's name, or NULL if either score is null. Ties go to the cheaper Naive Bayes."""
    return f"CASE {f1_naive_bayes} >= {f1_gru} WHEN true THEN '{NAIVE_BAYES}' WHEN false THEN '{GRU}' END"


def select_run_champions(stored_metrics: DataFrame) -> DataFrame:
    """Return each run's macro F1 scores, its champion, and both models' metrics as a `comparison` struct."""
    metrics_struct = F.struct(
        *(name for name in stored_metrics.columns if name not in ("run_name", "usable"))
    )
    per_model_aggs = (
        F.max(F.when(F.col("model") == name, metrics_struct)).alias(name)
        for name in (NAIVE_BAYES, GRU)
    )
    runs = stored_metrics.groupBy("run_name").agg(
        F.expr(f"max(f1_macro) FILTER (WHERE model = '{NAIVE_BAYES}') AS f1_macro_nb"),
        F.expr(f"max(f1_macro) FILTER (WHERE model = '{GRU}') AS f1_macro_gru"),
        F.struct(*per_model_aggs).alias("comparison"),
    )
    return runs.selectExpr(
        "run_name",
        f"{champion('f1_macro_nb', 'f1_macro_gru')} AS champion",
        "* EXCEPT (run_name)",
    )


def threshold_sweep(
    scored: DataFrame,
    probability_cols: Mapping[str, str],
    threshold_pcts: Sequence[int],
) -> DataFrame:
    """Compute coverage and accuracy per model and confidence threshold. `probability_cols` is keyed by model name."""
    derived_cols = {}
    for column in probability_cols.values():
        # Rounding keeps a probability that is exactly on a threshold from falling just below it.
        derived_cols[f"{column}_confidence"] = F.round(F.array_max(column), 9)
        derived_cols[f"{column}_right"] = argmax(column) == F.col("sentiment_id")

    def build_threshold_record(model: str, pct: int) -> Record:
        is_accepted = f"{probability_cols[model]}_confidence >= {pct} / 100"
        n_accepted = f"count_if({is_accepted})"
        n_correct = f"count_if({is_accepted} AND {probability_cols[model]}_right)"
        return {
            "model": f"'{model}'",
            "threshold_pct": pct,
            "accepted": n_accepted,
            "correct": n_correct,
            "coverage": metrics.safe_divide(n_accepted, "count(*)"),
            "accuracy": metrics.safe_divide(n_correct, n_accepted),
        }

    rows = (
        build_threshold_record(model, pct)
        for model in probability_cols
        for pct in threshold_pcts
    )
    return scored.withColumns(derived_cols).selectExpr(inline_records_sql(rows))


def bootstrap_margin_interval(
    predictions: DataFrame,
    baseline_col: str,
    candidate_col: str,
    n_resamples: int = 20_000,
) -> DataFrame:
    """Return one row with the candidate's macro F1 minus the baseline's, and its 95% paired bootstrap interval.

    The metric depends only on each review's true class and two predictions. Sampling reviews with
    replacement is therefore a multinomial draw over those 27 combinations, and the data is read once.
    """
    joint_counts = np.zeros((len(CLASS_IDS),) * 3, np.int64)
    for *combination, count in (
        predictions.groupBy("sentiment_id", baseline_col, candidate_col)
        .count()
        .collect()
    ):
        joint_counts[tuple(combination)] = count
    n_reviews = int(joint_counts.sum())
    samples = np.random.default_rng(SEED).multinomial(
        n_reviews, joint_counts.ravel() / max(n_reviews, 1), n_resamples
    )
    low, high = np.percentile(
        _f1_margin(samples.reshape(-1, *joint_counts.shape)), [2.5, 97.5]
    ).tolist()
    return create_small_dataframe(
        predictions.sparkSession,
        [(n_reviews, float(_f1_margin(joint_counts)), low, high, low <= 0 <= high)],
        "test_reviews BIGINT, margin DOUBLE, margin_low DOUBLE, margin_high DOUBLE, is_tie BOOLEAN",
    )


def _f1_margin(joint_counts: np.ndarray) -> np.ndarray:
    def f1_macro(matrix: np.ndarray) -> np.ndarray:
        denominator = matrix.sum(axis=-1) + matrix.sum(axis=-2)
        return (
            2 * matrix.diagonal(axis1=-2, axis2=-1) / np.maximum(denominator, 1)
        ).mean(axis=-1)

    return f1_macro(joint_counts.sum(axis=-2)) - f1_macro(joint_counts.sum(axis=-1))
