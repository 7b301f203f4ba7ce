"""Tests that shuffle volume in fitting and scoring depends on the input reviews, not on vocabulary size."""

import pytest
from pyspark.sql import DataFrame

from tamiz.models import experiments, naive_bayes
from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.tfidf import with_words
from tamiz.operators import bloom, lookup, skew, terms
from tamiz.operators.broadcasts import BROADCAST_SETTING
from tests.comparing import assert_same_rows


def reviews(spark, n_rows: int, n_shared: int = 200) -> DataFrame:
    """Build synthetic reviews, each with one of `n_shared` shared words and one unique word."""

    def build_word_expr(prefix: str, number_expr: str) -> str:
        return f"concat('{prefix}', translate(string({number_expr}), '0123456789', 'abcdefghij'))"

    text_expr = f"concat_ws(' ', {build_word_expr('w', f'id % {n_shared}')}, {build_word_expr('x', 'id')}) AS text_raw"
    return spark.range(0, n_rows, 1, 2).selectExpr(
        "id AS review_id", f"int(id % {n_shared} % 3) AS sentiment_id", text_expr
    )


@pytest.fixture
def shuffled(monkeypatch) -> list[tuple[DataFrame, DataFrame]]:
    """Record the input and lookup DataFrames of each lookup's shuffle join."""

    def salted_join_spy(df, lookup_df, *args):
        join_inputs.append((df, lookup_df))
        return skew.salted_join(df, lookup_df, *args)

    join_inputs = []
    monkeypatch.setattr(lookup, "salted_join", salted_join_spy)
    return join_inputs


@pytest.fixture
def only_filters_fit(configured, monkeypatch):
    """Force blockwise scoring and return a context manager factory that caps broadcasts near a Bloom filter's size."""
    monkeypatch.setattr(naive_bayes, "_BYTES_WORTH_BLOCKS", 0)
    return lambda: configured({BROADCAST_SETTING: "4000"})


def count_unmatched(df: DataFrame, lookup_df: DataFrame) -> int:
    return df.join(lookup_df, "term", "left_anti").count()


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(bloom, "MEMBERS_PER_SHARD", 300)
    df = spark.range(20_000).selectExpr("string(nullif(id, 7)) AS key")
    members_df = df.filter("int(key) % 20 = 0")
    filtered_df = bloom.bloom_prefilter(df, members_df, "key", 1000)
    assert members_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 1100
    assert bloom.bloom_prefilter(df, members_df.limit(0), "key", 0).isEmpty()
    with configured({BROADCAST_SETTING: "0"}):
        assert bloom.bloom_prefilter(df, members_df, "key", 1000) is df


def test_cross_validation_filters_out_of_vocabulary_terms_before_shuffle(
    spark, only_filters_fit, shuffled
):
    train_df = reviews(spark, 2000, 201)
    with only_filters_fit():
        actual = experiments.cross_validate(train_df, 2).toArrow()
    assert len(shuffled) == 3 and all(
        count_unmatched(*join_sides) < 20 for join_sides in shuffled
    )
    assert_same_rows(experiments.cross_validate(train_df, 2), actual)


def test_bloom_prefilter_does_not_change_fitted_model(
    spark, only_filters_fit, shuffled
):
    expected = NaiveBayes.fit(reviews(spark, 2000)).table().toArrow()
    with only_filters_fit():
        assert_same_rows(NaiveBayes.fit(reviews(spark, 2000)).table(), expected)
    assert [count_unmatched(*join_sides) < 20 for join_sides in shuffled] == [True]


def test_large_input_is_scored_blockwise_even_with_broadcastable_vocabulary(
    spark, monkeypatch, capsys
):
    model = NaiveBayes.fit(reviews(spark, 2000))
    new_reviews_df = reviews(spark, 3000, 300)
    expected = model.classify(new_reviews_df).toArrow()
    monkeypatch.setattr(naive_bayes, "_BYTES_WORTH_BLOCKS", 1000)
    model.classify(new_reviews_df).explain()
    assert "FlatMapCoGroupsInArrow" in capsys.readouterr().out
    assert_same_rows(model.classify(new_reviews_df), expected)


def test_blocks_share_partitions_to_allow_map_side_aggregation(spark, monkeypatch):
    monkeypatch.setattr(terms, "_WORDS_PER_BLOCK", 30)
    blocks = terms.ReviewBlocks.of(
        with_words(reviews(spark, 160 * spark.sparkContext.defaultParallelism))
    )
    term_lookup = lookup.Lookup.of(blocks.counts([]), "term")
    slots_df = blocks.with_entries(
        term_lookup, lambda _, matched: matched.select(["slot"]), "slot INT"
    )
    assert slots_df.rdd.getNumPartitions() < blocks.rows.count() / 2


def test_extra_smoothing_values_add_no_columns_to_tuning_shuffle(
    spark, only_filters_fit, shuffled
):
    train_df = reviews(spark, 2000)
    validation_df = reviews(spark, 600, 300)
    with only_filters_fit():
        actual = experiments.tune(train_df, validation_df, [2], [1, 10, 100]).toArrow()
        experiments.tune(train_df, validation_df, [2], [100])
    assert len(shuffled) == 4 and shuffled[1][1].columns == shuffled[3][1].columns
    assert_same_rows(
        experiments.tune(train_df, validation_df, [2], [1, 10, 100]), actual
    )


def test_scoring_a_batch_shuffles_only_required_lookup_entries(
    spark, only_filters_fit, shuffled
):
    model = NaiveBayes.fit(reviews(spark, 6000, 3000))
    batch_df = reviews(spark, 100)
    with only_filters_fit():
        actual = model.classify(batch_df).toArrow()
    ((_, lookup_df),) = shuffled
    assert model.totals.n_terms == 3000 and 100 <= lookup_df.count() < 120
    assert_same_rows(model.classify(batch_df), actual)
