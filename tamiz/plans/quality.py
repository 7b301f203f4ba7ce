"""Data quality jobs to run before training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators import audit, leakage, sketches
from tamiz.plans.inputs import Inputs
from tamiz.sources import deliveries
from tamiz.sources.tables import Tables

log = logging.getLogger(__name__)


def audit_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the prepared corpus per split and overall: row counts, missing and duplicate texts, classes, lengths.

    The overall row has the split 'completo'. `duplicates` counts every occurrence of a text after the first.
    `p75_words` and `p95_words` are the usual candidates for the neural models' sequence length.
    """
    return audit.audit(Inputs(spark, data_dir).prepared)


def approx_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a very large corpus in one scan, with approximate distinct text counts and length percentiles.

    Row counts and the maximum length are exact. Distinct counts are typically within 1%.
    """
    return sketches.estimated_audit(Inputs(spark, data_dir).prepared)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each column of the raw corpus, and in total.

    A blank value is an empty or whitespace-only string. Nothing is cleaned or validated first.
    """
    return audit.null_profile(Tables(spark, data_dir).read("reviews_raw"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corpus's 0-4 labels and the submissions' 1-5 stars, each with the class it maps to.

    Out-of-range ratings are kept with a null class, so that invalid values stay visible. `share` is computed per
    source. Rows are sorted by source and rating.
    """
    tables = Tables(spark, data_dir)
    stars_df = tables.read("submissions").select("submission_id", "stars").distinct()
    corpus_counts_df = audit.rating_distribution(
        tables.read("reviews_raw"), "label", Inputs(spark, data_dir).lowest_label
    )
    submission_counts_df = audit.rating_distribution(stars_df, "stars", lowest=1)
    combined_df = corpus_counts_df.select(
        F.lit("reviews_raw").alias("source"), "*"
    ).unionByName(submission_counts_df.withColumn("source", F.lit("submissions")))
    return combined_df.orderBy("source", "label")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's class balance and each class's shortfall against the balanced sample's target size.

    Rows are sorted by split (train, validation, test), then by class.
    """
    inputs = Inputs(spark, data_dir)
    return audit.class_balance(
        inputs.read_prepared(for_text_work=False), inputs.tables.sample_sizes()
    )


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate review texts with their splits and whether their ratings conflict.

    `n_classes` above 1 means the same text has conflicting labels; `leaked` means it appears in both train and
    test.
    """
    return audit.find_duplicate_texts(Inputs(spark, data_dir).prepared)


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of word counts per split, to help choose a sequence length.

    `cumulative_share` is the share of the split's texts with at most `n_words` words.
    """
    return audit.length_histogram(Inputs(spark, data_dir).prepared)


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the malformed, mislabelled, blank and already existing records in each delivery file.

    Run this before a merge. `known_reviews` are ids already in the corpus, which the merge would overwrite.
    """
    inputs = Inputs(spark, data_dir)
    parsed_df = deliveries.parse_delivery_lines(
        inputs.tables.read_spread("delivery_lines")
    )
    return audit.delivery_quality(
        parsed_df, inputs.tables.read("reviews_raw"), inputs.lowest_label
    )


def leakage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for text overlap between train and test. If any is found, `passed` is false and a warning is logged."""
    overlap_table = leakage.measure_train_test_overlap(
        Inputs(spark, data_dir).prepared
    ).toArrow()
    if n_shared_texts := overlap_table["shared_texts"][0].as_py():
        log.warning(
            "leakage gate failed: train and test share %d texts", n_shared_texts
        )
    return spark.createDataFrame(overlap_table)


def approx_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag held-out reviews whose text may be in train, using Bloom filters instead of an exact comparison.

    There are no false negatives, and the false positive rate is below 0.1%.
    """
    inputs = Inputs(spark, data_dir)
    n_reviews = inputs.read_prepared(for_text_work=False).count()
    flagged_df = leakage.Leaks.screened(
        inputs.held_out, inputs.train, n_reviews
    ).marked()
    return flagged_df.selectExpr("review_id", "split", "leaked AS maybe_leaked")
