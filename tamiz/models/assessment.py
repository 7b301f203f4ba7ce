"""Evaluate classifiers on labelled reviews and build their metrics records."""

import time
from typing import Any

from pyspark.sql import DataFrame

from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.sequence_classifier import SequenceClassifier
from tamiz.operators import evaluation
from tamiz.operators.decisions import short_name
from tamiz.sources import metric_files

Classifier = NaiveBayes | SequenceClassifier
MetricsRecord = dict[str, Any]


def predict(
    model: Classifier, prepared: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each review's id, `passthrough_cols`, true and predicted class, and per-class probabilities."""
    reviews = prepared.select(
        "review_id", *passthrough_cols, "sentiment_id", "text_raw"
    )
    return evaluation.expand_probabilities(model.classify(reviews))


def compute_metrics(model_name: str, predictions: DataFrame) -> MetricsRecord:
    """Compute metrics for existing predictions, in the metric file format."""
    matrix = evaluation.build_confusion_matrices(
        predictions, {model_name: "predicted_id"}
    )
    return metric_files.metrics_to_document(
        evaluation.summarize_metrics(matrix).first()
    )


def evaluate(model: Classifier, test: DataFrame) -> MetricsRecord:
    """Return a classifier's metrics on prepared reviews, including wall-clock time per review."""
    start_time = time.monotonic()
    metrics = compute_metrics(model.name, predict(model, test))
    seconds_per_review = (time.monotonic() - start_time) / max(
        metrics["test_reviews"], 1
    )
    return metrics | {"inference_time_s": round(seconds_per_review, 6)}


def build_champion_record(
    naive_bayes: MetricsRecord, challenger: MetricsRecord
) -> MetricsRecord:
    """Return a record naming the model with the higher published macro F1, with both scores. Ties go to Naive Bayes."""
    scores = {
        f"f1_macro_{short_name(metrics['model'])}": metrics["f1_macro"]
        for metrics in (naive_bayes, challenger)
    }
    best = max(naive_bayes, challenger, key=lambda metrics: metrics["f1_macro"])
    return {"champion": best["model"], **scores, "test_reviews": best["test_reviews"]}
