"""Streaming jobs over incoming reviews: decision records, hourly sentiment, live model quality and a daily audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamiz.functions import text
from tamiz.functions.classes import (
    rating_to_class_id,
    is_low_confidence,
    argmax,
    class_column_names,
)
from tamiz.functions.utc import to_utc_date, utc_hour
from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.scorer import Scorer, classify_with_both
from tamiz.models.sequence_classifier import SequenceClassifier
from tamiz.operators import decisions, evaluation
from tamiz.settings import GRU, NAIVE_BAYES
from tamiz.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append,
    deduplicate_stream,
    read_appended,
    read_running_totals,
    start,
    start_running_totals,
)
from tamiz.streaming.state import StateSize

_DEDUP_KEY = "submission_id"


def _repartition_for_scoring(batch_df: DataFrame, state: StateSize) -> DataFrame:
    """Repartition a batch if the state partitioning it inherits is too coarse to use all cores for scoring."""
    parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(parallelism, _DEDUP_KEY)
        if parallelism > state.partitions
        else batch_df
    )


def start_scoring(
    submissions_df: DataFrame,
    scorer: Scorer,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    state: StateSize = StateSize(),
) -> StreamingQuery:
    """Write one decision record per submission, in the batch where it first appears."""

    def write_batch(batch_df: DataFrame, path: str) -> None:
        append(
            scorer.score(_repartition_for_scoring(batch_df, state), _DEDUP_KEY),
            folder,
            path,
            "decisions",
        )

    return start(
        deduplicate_stream(submissions_df.select(_DEDUP_KEY, "text"), _DEDUP_KEY),
        folder,
        write_batch,
        trigger,
        state,
    )


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all decision records published by `start_scoring`."""
    return read_appended(
        spark, folder, f"{_DEDUP_KEY} BIGINT, {decisions.RECORD_SCHEMA}", "decisions"
    )


def start_hourly_sentiment(
    submissions_df: DataFrame,
    model: NaiveBayes,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    state: StateSize = StateSize(),
) -> StreamingQuery:
    """Count predicted classes by submission hour. Late rows update the hour in which they were submitted."""
    group_keys = ["submitted_day", "submitted_hour"]
    events_df = submissions_df.filter(
        text.has_content("text") & F.isnotnull("submitted_at")
    ).select(
        _DEDUP_KEY,
        "text",
        to_utc_date("submitted_at").alias("submitted_day"),
        utc_hour("submitted_at").alias("submitted_hour"),
        F.expr(
            "unix_micros(received_at) - unix_micros(submitted_at) > 3600000000 AS is_late"
        ),
    )

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        conditions = {
            name: argmax("probabilities") == class_id
            for class_id, name in enumerate(class_column_names("n"))
        }
        conditions |= {
            "n_low_confidence": is_low_confidence("probabilities"),
            "n_late": F.col("is_late"),
        }
        indicator_cols = (
            condition.cast("long").alias(name) for name, condition in conditions.items()
        )
        return model.classify(_repartition_for_scoring(batch_df, state), "text").select(
            *group_keys, *indicator_cols
        )

    return start_running_totals(
        deduplicate_stream(events_df, _DEDUP_KEY),
        folder,
        compute_increments,
        group_keys,
        trigger,
        state,
    )


def read_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest hourly counts from `start_hourly_sentiment`."""
    counts_ddl = ", ".join(
        f"{name} BIGINT"
        for name in (*class_column_names("n"), "n_low_confidence", "n_late")
    )
    return read_running_totals(
        spark, folder, f"submitted_day DATE, submitted_hour INT, {counts_ddl}"
    )


def start_live_confusion(
    submissions_df: DataFrame,
    naive_bayes: NaiveBayes,
    gru: SequenceClassifier,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    state: StateSize = StateSize(),
) -> StreamingQuery:
    """Maintain confusion counts for both models, using the class of the customer's star rating as the label."""
    labeled_df = submissions_df.select(
        _DEDUP_KEY, "text", rating_to_class_id("stars", 1).alias("sentiment_id")
    )
    valid_df = labeled_df.filter(text.has_content("text") & F.isnotnull("sentiment_id"))
    group_keys = ["sentiment_id", "nb_id", "gru_id"]

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        predictions_df = classify_with_both(
            naive_bayes,
            gru,
            _repartition_for_scoring(batch_df, state),
            _DEDUP_KEY,
            "text",
        )
        return predictions_df.selectExpr(*group_keys, "1L AS n_reviews")

    return start_running_totals(
        deduplicate_stream(valid_df, _DEDUP_KEY),
        folder,
        compute_increments,
        group_keys,
        trigger,
        state,
    )


def read_live_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Read both running confusion matrices from `start_live_confusion`, one row per cell."""
    totals_df = read_running_totals(
        spark, folder, "sentiment_id INT, nb_id INT, gru_id INT, n_reviews BIGINT"
    )
    return evaluation.cells(
        evaluation.build_confusion_matrices(
            totals_df, {NAIVE_BAYES: "nb_id", GRU: "gru_id"}, count="n_reviews"
        )
    )


def start_audit(
    submissions_df: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    state: StateSize = StateSize(),
) -> StreamingQuery:
    """Maintain data quality metrics by day received, over all rows, deduplicated submissions and distinct texts."""
    received_df = submissions_df.withColumns(
        {"received_day": to_utc_date("received_at"), "text": text.clean("text")}
    )
    row_counts_df = received_df.selectExpr("received_day", "1L AS n_rows")
    word_counts_df = received_df.select(
        _DEDUP_KEY, "received_day", "stars", text.word_count("text").alias("words")
    )
    submission_metrics_df = deduplicate_stream(word_counts_df, _DEDUP_KEY).selectExpr(
        "received_day",
        "1L AS n_submissions",
        "bigint(words IS NULL) AS null_texts",
        "bigint(words <=> 0) AS empty_texts",
        "bigint(stars IS NOT NULL AND stars NOT BETWEEN 1 AND 5) AS bad_stars",
        "bigint(words) AS words",
        "words AS words_max",
    )
    digests_df = received_df.select("received_day", text.digest("text").alias("digest"))
    distinct_texts_df = deduplicate_stream(
        digests_df, "received_day", "digest"
    ).selectExpr("received_day", "1L AS distinct_texts")
    events_df = row_counts_df.unionByName(
        submission_metrics_df, allowMissingColumns=True
    )
    events_df = events_df.unionByName(distinct_texts_df, allowMissingColumns=True)
    return start_running_totals(
        events_df,
        folder,
        lambda batch_df: batch_df,
        ["received_day"],
        trigger,
        state,
        maxima=["words_max"],
    )


def read_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest daily metrics from `start_audit`."""
    count_cols = (
        "n_rows",
        "n_submissions",
        "null_texts",
        "empty_texts",
        "bad_stars",
        "words",
        "distinct_texts",
    )
    schema = f"received_day DATE, {', '.join(f'{name} BIGINT' for name in count_cols)}, words_max INT"
    return read_running_totals(spark, folder, schema).selectExpr(
        "received_day",
        "n_rows",
        "n_submissions",
        "null_texts",
        "empty_texts",
        "n_submissions - distinct_texts AS duplicates",
        "bad_stars",
        "try_divide(words, n_submissions - null_texts) AS words_mean",
        "words_max",
    )
