"""Jobs that aggregate predictions into insights by product, category, topic and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.cluster import materialize, run_concurrently
from tamiz.functions.classes import argmax
from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.topics import NO_TOPIC_ID, with_topic_words
from tamiz.models.word_index import WordIndex, word_counts
from tamiz.operators import aspects, index_coverage, insights, sketches
from tamiz.plans.inputs import Inputs
from tamiz.settings import LONG_SEQUENCES


def _classify(model: NaiveBayes, submissions: DataFrame) -> DataFrame:
    return model.classify(submissions, "text").withColumn(
        "predicted_id", argmax("probabilities")
    )


def _classify_valid_submissions(
    inputs: Inputs, required_column: str, *extra_columns: str
) -> DataFrame:
    """Classify submissions that have non-blank text and a non-null `required_column`, using Naive Bayes."""
    submissions_df = inputs.readable_submissions(
        required_column, *extra_columns
    ).filter(F.isnotnull(required_column))
    return _classify(inputs.naive_bayes(), submissions_df)


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's new reviews by predicted sentiment, alongside its labelled corpus baseline.

    A `negative_share` well above `corpus_negative_share` suggests that the product has deteriorated.
    """
    inputs = Inputs(spark, data_dir)
    return insights.sentiment_by_product(
        _classify_valid_submissions(inputs, "product_id", "stars"),
        inputs.read_prepared(for_text_work=False),
    )


def worst_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the `k` products with the most negative new reviews in each category."""
    return insights.most_negative_per_category(
        _classify_valid_submissions(
            Inputs(spark, data_dir), "product_id", "product_category"
        ),
        k,
    )


def daily_sentiment_trend(
    spark: SparkSession, data_dir: str, prior_days: int = 7
) -> DataFrame:
    """Compare each category's daily share of negative reviews with the preceding `prior_days` to detect increases.

    Reviews are grouped by UTC submission date (event time), so late arrivals count on the day they were written.
    """
    return insights.daily_trend(
        _classify_valid_submissions(
            Inputs(spark, data_dir), "submitted_at", "product_category"
        ),
        prior_days,
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for price, shipping and quality separately, to capture mixed opinions in new reviews.

    Each clause that mentions an aspect is classified independently, and the results are averaged per aspect.
    A review has rows only for the aspects it mentions.
    """
    inputs = Inputs(spark, data_dir)
    clauses_df = aspects.extract_aspect_clauses(inputs.submissions(), "submission_id")
    return aspects.aggregate_by_aspect(
        inputs.naive_bayes().classify_words(clauses_df), "submission_id"
    )


def topic_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate new reviews by topic and predicted sentiment to show which topics drive complaints."""
    inputs = Inputs(spark, data_dir)
    classifier, topic_model = run_concurrently(
        spark, inputs.naive_bayes, inputs.topic_model
    )
    topic_model = topic_model.named(inputs.tables.topic_names(topic_model.n_topics))
    submissions_df = inputs.readable_submissions()
    topic_ids = range(NO_TOPIC_ID, topic_model.n_topics)
    counts_df = insights.sentiment_by_topic(
        _classify(classifier, submissions_df),
        topic_model.assign(submissions_df, "text"),
        topic_ids,
    )
    return counts_df.select(
        "tema_id",
        topic_model.topic_name("tema_id").alias("tema_nombre"),
        *counts_df.columns[1:],
    )


def complaint_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the unigrams and bigrams that best distinguish each category's negative reviews.

    `share_gap` is the share of the category's negative reviews with the term minus that of its other reviews.
    """
    inputs = Inputs(spark, data_dir)
    return insights.complaint_terms(
        with_topic_words(inputs.prepared, inputs.tables.stop_words()), k
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content words and bigrams with a frequency of at least 0.1% in new reviews, with approximate counts."""
    inputs = Inputs(spark, data_dir)
    return sketches.frequent_terms(
        with_topic_words(inputs.submissions(), inputs.tables.stop_words(), "text")
    )


def vocabulary_drift(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Track out-of-vocabulary tokens in submissions by month, as a signal for retraining.

    `unknown_tokens` have no id of their own; `unseen_tokens` are the subset that never occurred in train.
    """
    inputs = Inputs(spark, data_dir)
    word_counts_df = materialize(word_counts(inputs.train))
    vocabulary_df = (
        WordIndex.of(word_counts_df, LONG_SEQUENCES)
        .table(spark)
        .filter(f"idx < {LONG_SEQUENCES.max_vocab_size}")
    )
    return index_coverage.monthly_drift(
        inputs.submissions("received_at"), word_counts_df, vocabulary_df, k
    )
