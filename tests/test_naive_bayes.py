"""Tests for Naive Bayes against a hand-computed example, and for the jobs that store or break down its scores."""

import pytest
from pyspark.sql import functions as F

from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.tfidf import Tfidf, with_words
from tamiz.operators import lookup, skew
from tamiz.operators.broadcasts import BROADCAST_SETTING
from tamiz.plans import features, insights
from tests import awkward_data
from tests.comparing import assert_same_rows

TRAIN = [("caro caro roto", 0), ("roto", 0), ("caro", 4), ("genial", 4)]


@pytest.fixture
def tiny_dir(data_with) -> str:
    rows = [(text, label, "train") for text, label in TRAIN] + [
        ("roto", 0, "test"),
        ("otro", 4, "test"),
    ]
    texts = [
        "CARO, <b>pero</b> el paquete: roto. ¡Caro! El envío; 2no funciona aunque caros",
        "genial",
        None,
    ]
    received_at = awkward_data.submissions()[0][-1]
    return data_with(
        reviews_raw=[(i, *row, None, None) for i, row in enumerate(rows)],
        submissions=[
            (i, text, None, None, None, None, received_at)
            for i, text in enumerate(texts)
        ]
        * 2,
    )


def test_aspect_sentiment_averages_clause_scores_per_aspect(spark, tiny_dir):
    # "caro" has likelihood 0.4259 in the negative class and 2 / 3 in the positive class, so P(negative) is 0.3898.
    df = insights.aspect_sentiment(spark, tiny_dir).selectExpr(
        "aspect", "n_clauses", "round(p_negativo, 4)"
    )
    assert sorted(df.collect()) == [
        ("calidad", 1, 0.5),
        ("envío", 2, 0.5663),
        ("precio", 2, 0.3898),
    ]


NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    skew.ROWS_PER_SALT_SETTING: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "word", ["siempre", "novedad", "wab"], ids=["pruned", "unseen", "rare_in_train"]
)
def test_hot_term_is_salted_across_partitions(spark, configured, monkeypatch, word):
    def make_reviews(n_rows: int, first_word: str):
        text = f"concat('{first_word} w', translate(lpad(id % 97, 2, '0'), '0123456789', 'abcdefghij')) AS text_raw"
        return spark.range(n_rows).selectExpr(
            "id AS review_id", "int(id % 3) AS sentiment_id", text
        )

    def salted_join_spy(df, lookup_df, key, hot_keys, how):
        joined_dfs.append(skew.salted_join(df, lookup_df, key, hot_keys, "left"))
        return skew.salted_join(df, lookup_df, key, hot_keys, how)

    def collect_results() -> list:
        return [
            model.classify(test_df).toArrow(),
            tfidf.weigh(with_words(test_df)).toArrow(),
        ]

    train_df = make_reviews(300, "siempre")
    test_df = make_reviews(16_000, word)
    joined_dfs = []
    model = NaiveBayes.fit(train_df)
    tfidf = Tfidf.fit(with_words(train_df), [300])
    broadcast_results = collect_results()
    monkeypatch.setattr(lookup, "salted_join", salted_join_spy)
    with configured(NO_BROADCAST_CONF):
        for actual, expected, joined_df in zip(
            collect_results(), broadcast_results, joined_dfs, strict=True
        ):
            assert_same_rows(actual, expected)
            partition_counts = (
                joined_df.groupBy(F.spark_partition_id())
                .agg(F.count_if(F.col("term") == word))
                .collect()
            )
            assert 0 < max(n for _, n in partition_counts) < 16_000 / 4


@pytest.fixture
def long_tailed(spark):
    """Reviews that each have a few frequent terms (in half of the rows) and one rare term (in only two rows)."""
    common_terms = "if(id % 2 = 0, 'muy muy buen precio y envío rápido', 'llegó roto y tarde, mala compra')"
    text = f"concat({common_terms}, ' w', translate(string(id % 1000), '0123456789', 'abcdefghij'))"
    columns = (
        "id AS review_id",
        "int(id % 3) AS sentiment_id",
        f"if(id = 7, NULL, {text}) AS text_raw",
    )
    return spark.range(2000).selectExpr(*columns)


def test_large_vocabulary_join_shuffles_only_rare_terms(
    long_tailed, configured, monkeypatch
):
    def salted_join_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return skew.salted_join(df, *args)

    def collect_results() -> list:
        model = NaiveBayes.fit(long_tailed)
        return [model.table().toArrow(), model.classify(long_tailed).toArrow()]

    broadcast_results = collect_results()
    shuffled_row_counts = []
    monkeypatch.setattr(lookup, "salted_join", salted_join_spy)
    with configured({BROADCAST_SETTING: "10000"}):
        for actual, expected in zip(collect_results(), broadcast_results):
            assert_same_rows(actual, expected)
    assert len(shuffled_row_counts) == 2 and max(shuffled_row_counts) <= 2 * 2000


def test_explanations_aggregate_without_shuffle_after_union(
    long_tailed, configured, capsys
):
    model = NaiveBayes.fit(long_tailed)
    expected = model.explain(long_tailed, 3).toArrow()
    with configured({BROADCAST_SETTING: "10000"}):
        explanations_df = model.explain(long_tailed, 3)
        explanations_df.explain()
        downstream_plan, union, _ = capsys.readouterr().out.partition("Union")
        assert union and "Exchange" not in downstream_plan
        assert_same_rows(explanations_df, expected)
