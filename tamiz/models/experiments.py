"""Naive Bayes experiments. Model variants within an experiment share their passes over the reviews."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import create_small_dataframe, run_concurrently
from tamiz.functions import text
from tamiz.functions.classes import argmax
from tamiz.models.assessment import predict
from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.tfidf import FitScope
from tamiz.operators import evaluation

_METRICS_SCHEMA = "vocabulary_size BIGINT, accuracy DOUBLE, f1_macro DOUBLE"
_TUNING_SCHEMA = f"max_ngram INT, smoothing_pct INT, {_METRICS_SCHEMA}, is_best BOOLEAN"
_FOLD_SCHEMA = f"fold INT, fit_reviews BIGINT, held_reviews BIGINT, {_METRICS_SCHEMA}"


def _evaluate_models(
    models: Sequence[NaiveBayes], reviews: DataFrame
) -> list[tuple[float, float]]:
    """Compute each model's accuracy and macro F1 in a single pass over the reviews."""
    by_name = {f"model_{i}": model for i, model in enumerate(models)}
    classified = NaiveBayes.classify_with_each(
        by_name, reviews.select("review_id", "sentiment_id", "text_raw")
    )
    predictions = classified.withColumns({name: argmax(name) for name in by_name})
    matrices = evaluation.build_confusion_matrices(
        predictions, {name: name for name in by_name}
    )
    metrics = {
        row.model: row[1:]
        for row in matrices.selectExpr("model", *evaluation.HEADLINE_METRICS).collect()
    }
    return [metrics[name] for name in by_name]


def tune(
    train: DataFrame,
    validation: DataFrame,
    max_ngrams: Sequence[int],
    smoothing_pcts: Sequence[int],
) -> DataFrame:
    """Run a grid search over n-gram length and smoothing. Ties go to more smoothing, then to longer n-grams."""
    models = NaiveBayes.fit_many(
        train, [FitScope(max_ngram=max_ngram) for max_ngram in max_ngrams]
    )
    grid = {
        (n, pct): replace(model, alpha=pct / 100)
        for n, model in zip(max_ngrams, models)
        for pct in smoothing_pcts
    }
    metrics = dict(zip(grid, _evaluate_models(list(grid.values()), validation)))
    best = max(
        grid, key=lambda params: (round(metrics[params][1], 9), params[1], params[0])
    )
    rows = [
        (*params, model.totals.n_terms, *metrics[params], params == best)
        for params, model in grid.items()
    ]
    return create_small_dataframe(train.sparkSession, rows, _TUNING_SCHEMA)


def cross_validate(train: DataFrame, n_folds: int) -> DataFrame:
    """Run k-fold cross-validation, assigning folds by `review_id`. Skip folds that are empty or contain every row."""
    fold_expr = f"int(pmod(review_id, {n_folds}))"
    fold_sizes = dict(train.groupBy(F.expr(fold_expr)).count().collect())
    if len(fold_sizes) < 2:
        return create_small_dataframe(train.sparkSession, [], _FOLD_SCHEMA)
    folds = sorted(fold_sizes)
    models = NaiveBayes.fit_many(
        train, [FitScope(f"{fold_expr} != {fold}") for fold in folds]
    )

    def evaluate_fold(fold: int, model: NaiveBayes) -> tuple:
        (metrics,) = _evaluate_models([model], train.filter(f"{fold_expr} = {fold}"))
        return (
            fold,
            sum(model.totals.class_reviews),
            fold_sizes[fold],
            model.totals.n_terms,
            *metrics,
        )

    rows = run_concurrently(
        train.sparkSession,
        *(partial(evaluate_fold, fold, model) for fold, model in zip(folds, models)),
    )
    return create_small_dataframe(train.sparkSession, rows, _FOLD_SCHEMA)


def compare_fits(models: Mapping[str, NaiveBayes], test: DataFrame) -> DataFrame:
    """Return the number of training reviews, and the counts and F1 on `test`, for each named model and class."""

    def build_report(name: str, model: NaiveBayes) -> DataFrame:
        matrix = evaluation.build_confusion_matrices(
            predict(model, test), {name: "predicted_id"}, label="trained_on"
        )
        report = evaluation.class_report(matrix)
        train_reviews = (
            F.get(F.lit(model.totals.class_reviews), "sentiment_id")
            .cast("long")
            .alias("train_reviews")
        )
        return report.select(
            "trained_on",
            "sentiment_id",
            train_reviews,
            "support",
            "predicted",
            "correct",
            "f1",
        )

    return reduce(
        DataFrame.unionByName,
        (build_report(name, model) for name, model in models.items()),
    )


def measure_cleaning_effect(model: NaiveBayes, submissions: DataFrame) -> DataFrame:
    """Compare class and confidence before and after cleaning, for submissions whose markup changes their words."""
    affected = submissions.filter(text.may_contain_tag("text")).withColumn(
        "cleaned", text.clean("text")
    )
    affected = affected.filter(
        text.classic_text("text") != text.classic_text("cleaned")
    )
    versions = affected.selectExpr(
        "submission_id", "stack(2, 'sent', text, 'cleaned', cleaned) AS (version, text)"
    )
    prediction_cols = {
        "id": argmax("probabilities"),
        "confidence": F.array_max("probabilities"),
    }
    pivot_cols = (
        F.max(F.when(F.col("version") == version, column)).alias(f"{version}_{name}")
        for name, column in prediction_cols.items()
        for version in ("sent", "cleaned")
    )
    comparison = (
        model.classify(versions, "text").groupBy("submission_id").agg(*pivot_cols)
    )
    return comparison.withColumn("class_changed", F.expr("sent_id != cleaned_id"))
