"""Streaming jobs that process a stored table until caught up, then return the output table.

Rerunning a job with the same `output_dir` resumes from its checkpoint. Stateful streams size their state on
the first run for `expected_keys` reviews, which defaults to ten times the initial backlog.
"""

from pyspark.sql import DataFrame, SparkSession

from tamiz.cluster import resolve_output_dir, run_concurrently
from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.sequence_classifier import SequenceClassifier
from tamiz.plans.inputs import Inputs, model_store
from tamiz.plans.scoring import released_scorer
from tamiz.settings import GRU, NAIVE_BAYES
from tamiz.sources.replay import replay_table
from tamiz.sources.tables import Tables
from tamiz.streaming import deliveries, submissions
from tamiz.streaming.state import StateSize


def _replay_submissions(
    tables: Tables, stream_dir: str, expected_keys: int | None
) -> tuple[DataFrame, StateSize]:
    state_size = StateSize.of_backlog(
        tables.read("submissions"), expected_keys=expected_keys
    )
    return replay_table(tables, "submissions", stream_dir), state_size


def stream_score_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_if_missing: bool = False,
    expected_keys: int | None = None,
) -> DataFrame:
    """Score incoming submissions with the released models, storing one decision record per submission."""
    inputs = Inputs(spark, data_dir)
    scorer, artifact_dir = released_scorer(inputs, output_dir, fit_if_missing)
    stream_dir = f"{artifact_dir}/decision_stream"
    stream_df, state_size = _replay_submissions(
        inputs.tables, stream_dir, expected_keys
    )
    submissions.start_scoring(
        stream_df, scorer, stream_dir, state=state_size
    ).awaitTermination()
    return submissions.read_decisions(spark, stream_dir)


def stream_hourly_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_keys: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of predicted sentiment, updating past hours with late-arriving reviews.

    Hours are in UTC. `n_late` counts submissions that took more than an hour to arrive.
    """
    inputs = Inputs(spark, data_dir)
    store = model_store(spark, output_dir)
    model = store.load_or_fit(NaiveBayes, NAIVE_BAYES, inputs.naive_bayes).model
    stream_dir = f"{store.folder}/hourly_stream"
    stream_df, state_size = _replay_submissions(
        inputs.tables, stream_dir, expected_keys
    )
    submissions.start_hourly_sentiment(
        stream_df, model, stream_dir, state=state_size
    ).awaitTermination()
    return submissions.read_hourly_sentiment(spark, stream_dir)


def stream_live_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_keys: int | None = None,
) -> DataFrame:
    """Maintain running confusion matrices for both classifiers, using star ratings as ground truth."""
    inputs = Inputs(spark, data_dir)
    store = model_store(spark, output_dir)
    saved_models = run_concurrently(
        spark,
        lambda: store.load_or_fit(NaiveBayes, NAIVE_BAYES, inputs.naive_bayes),
        lambda: store.load_or_fit(
            SequenceClassifier,
            GRU,
            lambda: inputs.imported_gru(inputs.checked_network()),
        ),
    )
    models = [model for model, _ in saved_models]
    stream_dir = f"{store.folder}/confusion_stream"
    stream_df, state_size = _replay_submissions(
        inputs.tables, stream_dir, expected_keys
    )
    submissions.start_live_confusion(
        stream_df, *models, stream_dir, state=state_size
    ).awaitTermination()
    return submissions.read_live_confusion(spark, stream_dir)


def stream_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_keys: int | None = None,
) -> DataFrame:
    """Compute daily data quality metrics: resends, missing and duplicate texts, invalid ratings and lengths.

    `n_rows` includes resends and `n_submissions` does not. `duplicates` counts submissions that repeat a text
    from the same day.
    """
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/audit_stream"
    stream_df, state_size = _replay_submissions(
        Tables(spark, data_dir), stream_dir, expected_keys
    )
    submissions.start_audit(stream_df, stream_dir, state=state_size).awaitTermination()
    return submissions.read_audit(spark, stream_dir)


def stream_merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming delivery lines into the stored raw corpus. Lines may arrive out of order."""
    tables = Tables(spark, data_dir)
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/merge_stream"
    lines_df = replay_table(tables, "delivery_lines", stream_dir)
    deliveries.start_merge(
        lines_df, tables.read("reviews_raw"), stream_dir
    ).awaitTermination()
    return deliveries.read_merged(spark, stream_dir).drop("status")


def stream_leakage_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_keys: int | None = None,
) -> DataFrame:
    """Emit a leakage alert as soon as a delivery introduces a new text overlap between train and test.

    A correction does not retract an alert, as a model may already have been trained on the earlier version.
    """
    inputs = Inputs(spark, data_dir)
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/leakage_stream"
    lines_df = replay_table(inputs.tables, "delivery_lines", stream_dir)
    backlog_dfs = map(inputs.tables.read, ("reviews_raw", "delivery_lines"))
    state_size = StateSize.of_backlog(*backlog_dfs, expected_keys=expected_keys)
    corpus_df = inputs.before_deliveries().prepared
    query = deliveries.start_leakage_monitor(
        lines_df,
        corpus_df,
        stream_dir,
        state=state_size,
        lowest_label=inputs.lowest_label,
    )
    query.awaitTermination()
    return deliveries.read_leakage_alerts(spark, stream_dir)
