"""Streaming jobs over delivery lines: upsert into the raw corpus and monitor for new train/test leakage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamiz.cluster import run_concurrently
from tamiz.functions import text
from tamiz.operators import corpus
from tamiz.sources import deliveries
from tamiz.sources.buckets import BucketedTable
from tamiz.sources.versions import Versions
from tamiz.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append,
    deduplicate_stream,
    get_batch_versions,
    read_appended,
    start,
)
from tamiz.streaming.state import StateSize

log = logging.getLogger(__name__)

_OCCURRENCE_SCHEMA = "digest BINARY, is_train BOOLEAN, review_id BIGINT"
_ALERT_SCHEMA = "text_raw STRING, train_reviews BIGINT, test_reviews BIGINT"


def _get_initial_versions(spark: SparkSession, folder: str) -> Versions:
    return Versions(spark, f"{folder}/initial")


def _merged(spark: SparkSession, folder: str) -> BucketedTable:
    version_path = (
        get_batch_versions(spark, folder).newest()
        or _get_initial_versions(spark, folder).latest()
    )
    return BucketedTable.open(spark, folder, version_path)


def start_merge(
    lines_df: DataFrame,
    initial_df: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert delivery lines into a stored corpus initialized from `initial_df`, and quarantine invalid lines.

    Each batch publishes its valid lines as corpus deltas, together with its quarantined lines. Stored
    reviews are read and rewritten only in buckets that have accumulated enough deltas to need compaction.
    """
    spark = lines_df.sparkSession
    if not _get_initial_versions(spark, folder).newest():
        with _get_initial_versions(spark, folder).publish() as path:
            BucketedTable.create(
                corpus.with_tracking_columns(initial_df), "review_id", folder, path
            )

    def write_batch(parsed_df: DataFrame, path: str) -> None:
        target_table = _merged(spark, folder)
        updates_df = deliveries.accepted(parsed_df)
        run_concurrently(
            spark,
            lambda: target_table.write(updates_df, corpus.upsert, path),
            lambda: append(
                deliveries.get_quarantined_lines(parsed_df), folder, path, "quarantine"
            ),
        )

    return start(
        deliveries.parse_delivery_lines(lines_df),
        folder,
        write_batch,
        trigger,
        state=None,
    )


def read_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus maintained by `start_merge` as of its latest batch."""
    return _merged(spark, folder).read(corpus.upsert)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by `start_merge`."""
    return read_appended(spark, folder, deliveries.QUARANTINE_SCHEMA, "quarantine")


def _get_text_occurrences(prepared_df: DataFrame) -> DataFrame:
    return prepared_df.filter(
        "split IN ('train', 'test') AND text_raw IS NOT NULL"
    ).select(
        text.digest("text_raw").alias("digest"),
        F.expr("split = 'train' AS is_train"),
        "review_id",
        "text_raw",
    )


def _detect_new_leaks(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Aggregate two occurrence streams to find texts that are in both train and test only because of deliveries."""
    keys = ("digest", "is_train", "review_id")
    reviews_df = deduplicate_stream(
        stored_df.unionByName(delivered_df.select(*keys)), *keys
    )
    events_df = reviews_df.select("digest", "is_train")
    for extra_df in (
        stored_df.selectExpr("digest", "is_train AS stored_in_train"),
        delivered_df.select("digest", "text_raw"),
    ):
        events_df = events_df.unionByName(extra_df, allowMissingColumns=True)
    text_counts_df = events_df.groupBy("digest").agg(
        F.max("text_raw").alias("text_raw"),
        F.expr("count_if(is_train) AS train_reviews"),
        F.expr("count_if(NOT is_train) AS test_reviews"),
        F.expr("min(stored_in_train) <=> max(stored_in_train) AS was_apart"),
    )
    return text_counts_df.filter(
        "train_reviews > 0 AND test_reviews > 0 AND was_apart"
    ).drop("digest", "was_apart")


def start_leakage_monitor(
    lines_df: DataFrame,
    stored_df: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    state: StateSize = StateSize(),
    lowest_label: int = 0,
) -> StreamingQuery:
    """Alert on each text that deliveries leak across train and test, given the prepared reviews in `stored_df`.

    The first batch loads the stored reviews into the state store, keyed by digest. Each later batch
    updates only the state for its own texts, and writes an alert with the current counts for each
    of them that now appears in both splits.
    """
    spark = lines_df.sparkSession
    occurrence_index = Versions(spark, f"{folder}/stored_sightings")
    if not occurrence_index.newest():
        with occurrence_index.publish() as path:
            _get_text_occurrences(stored_df).drop("text_raw").write.parquet(path)

    def write_batch(alerts_df: DataFrame, path: str) -> None:
        append(alerts_df, folder, path, "alerts")
        if n_alerts := alerts_df.count():
            log.warning(
                "a delivery makes train and test share %d texts; see %s/alerts",
                n_alerts,
                path,
            )

    baseline_df = spark.readStream.schema(_OCCURRENCE_SCHEMA).parquet(
        occurrence_index.latest()
    )
    delivered_df = _get_text_occurrences(
        corpus.prepare(
            deliveries.accepted(deliveries.parse_delivery_lines(lines_df)), lowest_label
        )
    )
    return start(
        _detect_new_leaks(baseline_df, delivered_df),
        folder,
        write_batch,
        trigger,
        state,
        mode="update",
    )


def read_leakage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per text reported by `start_leakage_monitor`. Counts only increase, so the maximum is the latest."""
    alerts_df = read_appended(spark, folder, _ALERT_SCHEMA, "alerts")
    return alerts_df.groupBy("text_raw").agg(
        *(F.max(name).alias(name) for name in ("train_reviews", "test_reviews"))
    )
