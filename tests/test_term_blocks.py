"""Tests that blockwise term counts and weights match those computed from one row per (review, term)."""

import pytest
from pyspark.sql import functions as F

from tamiz.functions.classes import build_class_array, count_by_class
from tamiz.models import naive_bayes
from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.tfidf import Tfidf, with_words
from tamiz.operators import lookup, skew, terms
from tamiz.operators.broadcasts import BROADCAST_SETTING
from tamiz.plans.catalog import JOBS
from tamiz.plans.inputs import Inputs
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(terms, "_WORDS_PER_BLOCK", 300)


@pytest.fixture
def shuffled_rows(monkeypatch) -> list[int]:
    """Record the number of input rows shuffled by each lookup join."""

    def salted_join_spy(df, *args):
        row_counts.append(df.count())
        return skew.salted_join(df, *args)

    row_counts = []
    monkeypatch.setattr(lookup, "salted_join", salted_join_spy)
    return row_counts


@pytest.fixture
def stock_phrases(spark):
    """Return synthetic reviews in two partitions, each containing the same eight terms."""
    text_expr = "array('muy buen precio', 'llegó roto', NULL)[id % 3] AS text_raw"
    return spark.range(0, 3000, 1, 2).selectExpr(
        "id AS review_id", "int(id % 3) AS sentiment_id", text_expr
    )


def test_fit_shuffles_each_term_once_per_block(
    stock_phrases, nothing_fits_a_broadcast, shuffled_rows
):
    assert NaiveBayes.fit(stock_phrases).totals.n_terms == 8
    assert shuffled_rows == [2 * 8]


def test_counts_and_weights_are_independent_of_block_boundaries(
    spark, awkward_dir, small_blocks
):
    train_df = Inputs(spark, awkward_dir).train
    words_df = with_words(train_df)
    count_exprs = (
        F.sum("tf").alias("occurrences"),
        F.count("*").alias("doc_freq"),
        *count_by_class("sentiment_id"),
    )
    assert_same_rows(
        terms.term_statistics(words_df, True),
        terms.term_frequencies(words_df).groupBy("term").agg(*count_exprs),
    )

    sums_expr = build_class_array(
        lambda class_id: f"sum(if(sentiment_id = {class_id}, weight_0, 0))"
    ).alias("sums")
    rowwise_sums_df = (
        Tfidf.fit(words_df, [train_df.count()])
        .weigh(words_df)
        .groupBy("term")
        .agg(sums_expr)
    )
    expected_df = rowwise_sums_df.selectExpr(
        "term", "posexplode(sums) AS (sentiment_id, weight_sum)"
    )
    assert_same_rows(
        NaiveBayes.fit(train_df).table().select(expected_df.columns), expected_df
    )


def test_scoring_large_input_shuffles_each_term_once_per_block(
    stock_phrases, monkeypatch, request, shuffled_rows
):
    reviews_df = stock_phrases.withColumn(
        "review_id", F.expr("nullif(review_id % 2000, 5)")
    ).drop("sentiment_id")
    model = NaiveBayes.fit(stock_phrases)
    expected = model.classify(reviews_df).toArrow()
    monkeypatch.setattr(naive_bayes, "_BYTES_WORTH_BLOCKS", 0)
    request.getfixturevalue("nothing_fits_a_broadcast")
    assert_same_rows(model.classify(reviews_df), expected)
    assert shuffled_rows == [2 * 8]
    assert model.classify(
        reviews_df.filter("text_raw IS NULL")
    ).first().probabilities == pytest.approx([1 / 3] * 3)
    assert model.classify(reviews_df.filter("review_id < 0")).isEmpty()


@pytest.mark.parametrize(
    "name", ["daily_sentiment_trend", "aspect_sentiment", "stream_hourly_sentiment"]
)
def test_blockwise_scoring_jobs_match_reference_sql(
    spark, awkward_dir, configured, monkeypatch, name
):
    monkeypatch.setattr(naive_bayes, "_BYTES_WORTH_BLOCKS", 0)
    with configured({BROADCAST_SETTING: "2000"}):
        assert_same_rows(
            JOBS[name](spark, awkward_dir), run_reference_sql(name, awkward_dir)
        )
