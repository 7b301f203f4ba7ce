"""Jobs that compare Naive Bayes with the imported GRU and read the results of past runs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.cluster import materialize, resolve_output_dir, run_concurrently
from tamiz.models.scorer import classify_with_both
from tamiz.operators import error_analysis, evaluation
from tamiz.plans.inputs import Inputs
from tamiz.settings import GRU, NAIVE_BAYES
from tamiz.sources import metric_files
from tamiz.sources.tables import Tables
from tamiz.sources.versions import Versions


def _score_reviews(
    spark: SparkSession,
    data_dir: str,
    choose: Callable[[Inputs], DataFrame] = Inputs.leak_free_test,
) -> DataFrame:
    """Return the reviews selected by `choose` with both models' probabilities and predicted classes."""
    inputs = Inputs(spark, data_dir)
    import_gru = partial(inputs.imported_gru, inputs.checked_network())
    return classify_with_both(
        *run_concurrently(
            spark, inputs.naive_bayes, import_gru, partial(choose, inputs)
        )
    )


def _test_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.build_confusion_matrices(
        _score_reviews(spark, data_dir), {NAIVE_BAYES: "nb_id", GRU: "gru_id"}
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both classifiers on all published metrics, without saving or releasing anything."""
    return evaluation.summarize_metrics(_test_confusion_matrices(spark, data_dir))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both classifiers' confusion matrices on the test set, as counts and normalized by true class."""
    return evaluation.cells(_test_confusion_matrices(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 on the test set for each classifier and class."""
    return evaluation.class_report(_test_confusion_matrices(spark, data_dir))


def model_comparison_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both classifiers per product category to show where the overall champion is outperformed."""
    return error_analysis.metrics_by_category(_score_reviews(spark, data_dir))


def champion_margin_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the test set macro F1 difference, GRU minus Naive Bayes, is statistically significant.

    `margin_low` and `margin_high` bound a 95% paired bootstrap confidence interval; `is_tie` is true if it includes 0.
    """
    return evaluation.bootstrap_margin_interval(
        _score_reviews(spark, data_dir), "nb_id", "gru_id"
    )


def doubt_signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the doubt and low-confidence flags identify the champion's errors on the test set.

    The flags are useful if `error_rate` is clearly higher in the flagged rows than in the unflagged row.
    """
    return error_analysis.errors_by_flags(_score_reviews(spark, data_dir))


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down both classifiers' test errors by text length, number of negations and original label."""
    return error_analysis.errors_by_slice(_score_reviews(spark, data_dir))


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between coverage and accuracy across confidence thresholds on the validation set.

    A review is `accepted`, and needs no manual check, if the model's confidence meets the threshold. Scoring uses
    a threshold of 60.
    """
    scored = _score_reviews(spark, data_dir, lambda inputs: inputs.validation)
    return evaluation.threshold_sweep(
        scored, {NAIVE_BAYES: "p_nb", GRU: "p_gru"}, range(30, 100, 5)
    )


def suspect_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List held-out reviews whose rating both classifiers confidently contradict, suggesting irony or a mislabel."""
    return error_analysis.find_suspected_mislabels(
        _score_reviews(spark, data_dir, lambda inputs: inputs.held_out)
    )


def stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metric files of past training runs into one typed table, flagging invalid files.

    A file is valid if it holds a single JSON object with a numeric macro F1. Fields of the wrong type are read as null.
    """
    return metric_files.parse_metric_files(Tables(spark, data_dir).read("metric_files"))


def stored_run_champions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the champion of each past run that has both metric files, and publish the records as JSON.

    A run with a missing or invalid file has no champion; the other model is not selected by default.
    """
    runs = materialize(evaluation.select_run_champions(stored_metrics(spark, data_dir)))
    with Versions(
        spark, f"{resolve_output_dir(spark, output_dir)}/run_champions"
    ).publish() as version_dir:
        runs.filter("champion IS NOT NULL").write.json(version_dir)
    return runs.drop("comparison")
