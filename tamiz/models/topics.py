"""Topic modelling with latent Dirichlet allocation (LDA) over unigram and bigram counts of content words.

Fitting uses batch variational Bayes. In each pass, tasks compute expected topic-term counts for their
reviews and the results are summed. Every review therefore contributes exactly once per pass, and each
task returns only a topic-term matrix, whose size is bounded by the vocabulary limit.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.cluster import cached
from tamiz.functions.classes import argmax
from tamiz.functions.text import tokenize_for_topics
from tamiz.kernels.batches import (
    matrix_to_list_array,
    list_array_to_matrix,
    count_vectorize,
)
from tamiz.kernels.lda import (
    iter_bow_chunks,
    compute_expected_counts,
    infer_topic_mixtures,
    exp_dirichlet_expectation,
)
from tamiz.operators.shards import Shards, busy_shard_count, shards_of
from tamiz.operators.terms import term_statistics
from tamiz.settings import SEED, TOPIC_PRUNING, TOPICS, PruningSettings
from tamiz.sources import files
from tamiz.sources.tables import topic_key
from tamiz.sources.versions import read_table

log = logging.getLogger(__name__)

# User-facing placeholders for texts without content words and for unnamed topics.
NO_TOPIC_ID = -1
NO_TOPIC_NAME = "no determinable (texto insuficiente)"
PROVISIONAL_NAME = "Revisar tras inspección"

FIT_STEPS = 20
MIXTURE_STEPS = 50

_TERMS_SCHEMA = "term STRING, term_id INT, doc_freq BIGINT, occurrences BIGINT, pseudo_counts ARRAY<DOUBLE>"


def with_topic_words(
    reviews: DataFrame, stop_words: Sequence[str], text_col: str = "text_raw"
) -> DataFrame:
    """Add a `words` column with the content words of each review."""
    return reviews.withColumn("words", tokenize_for_topics(text_col, stop_words))


@dataclass(frozen=True)
class TopicVocabulary:
    """The most frequent terms, in code point order, and the number of training reviews."""

    table: pa.Table
    n_reviews: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, pruning: PruningSettings = TOPIC_PRUNING
    ) -> "TopicVocabulary":
        """Fit on the `words` column of the training reviews."""
        n_reviews = train_df.count()
        is_eligible = F.col("doc_freq").between(
            pruning.min_reviews, pruning.max_reviews(n_reviews)
        )
        top_terms = (
            term_statistics(train_df)
            .filter(is_eligible)
            .orderBy(F.desc("occurrences"), "term")
            .limit(pruning.max_terms)
        )
        table = (
            top_terms.select("term", "doc_freq", "occurrences")
            .toArrow()
            .sort_by("term")
        )
        return cls(
            table.add_column(1, "term_id", pa.array(range(len(table)), pa.int32())),
            n_reviews,
        )

    @property
    def terms(self) -> list[str]:
        """The terms, ordered by term id."""
        return self.table["term"].to_pylist()

    def shared_ids(self, other: "TopicVocabulary") -> tuple[list[int], list[int]]:
        """Return aligned lists of the shared terms' ids in this vocabulary and in `other`."""
        shared_terms = self.table.join(
            other.table, "term", join_type="inner", right_suffix="_other"
        ).sort_by("term")
        return (
            shared_terms["term_id"].to_pylist(),
            shared_terms["term_id_other"].to_pylist(),
        )

    def bag(self) -> Column:
        """Encode `words` as a bag of words: a struct of ascending in-vocabulary `term_ids` and their `counts`.

        The lookup runs inside each task to avoid exploding the terms and shuffling to
        regroup them.
        """
        vocabulary = self.table["term"].combine_chunks()

        @F.arrow_udf("struct<term_ids: array<int>, counts: array<int>>")
        def term_counts(words: pa.Array) -> pa.Array:
            return count_vectorize(words, vocabulary)

        return term_counts("words")

    def bags(self, reviews: DataFrame) -> DataFrame:
        """Return `review_id`, `term_ids` and `counts` for each review. Requires a `words` column."""
        return reviews.select("review_id", self.bag().alias("bag")).select(
            "review_id", "bag.*"
        )


def total_count(counts_col: str) -> Column:
    """Sum the elements of an array column of counts."""
    return F.expr(f"aggregate({counts_col}, 0L, (total, count) -> total + count)")


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model: per-topic Dirichlet parameters over the vocabulary, and names by topic key."""

    name: ClassVar[str] = "Topics"

    stop_words: Sequence[str]
    vocabulary: TopicVocabulary
    pseudo_counts: np.ndarray
    topic_names: Mapping[str, str | None]
    empty_train_texts: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        stop_words: Sequence[str],
        n_topics: int = TOPICS.n_topics,
    ) -> "TopicModel":
        """Fit the vocabulary and topics on prepared reviews. Both priors are `1 / n_topics`."""
        return cls.fit_many(train_df, stop_words, [n_topics])[0]

    @classmethod
    def fit_many(
        cls, train_df: DataFrame, stop_words: Sequence[str], topic_counts: Sequence[int]
    ) -> list["TopicModel"]:
        """Fit one model per topic count, sharing the passes over the data."""
        return _fit(
            train_df,
            stop_words,
            lambda vocabulary: [
                _init_random_topics(k, vocabulary) for k in topic_counts
            ],
        )

    def refit(self, train_df: DataFrame) -> "TopicModel":
        """Fit a new vocabulary and model, warm-starting from these topics so they change only if the data has."""

        def warm_start(vocabulary: TopicVocabulary) -> list[np.ndarray]:
            initial_counts = _init_random_topics(self.n_topics, vocabulary)
            new_ids, old_ids = vocabulary.shared_ids(self.vocabulary)
            initial_counts[:, new_ids] = self.pseudo_counts[:, old_ids]
            return [initial_counts]

        return _fit(train_df, self.stop_words, warm_start)[0]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model, each topic's top terms, and the current topic names."""
        terms = self.vocabulary.table.append_column(
            "pseudo_counts", matrix_to_list_array(self.pseudo_counts.T)
        )
        spark.createDataFrame(terms, _TERMS_SCHEMA).write.parquet(f"{model_dir}/terms")
        metadata = {
            "n_topics": self.n_topics,
            "n_reviews": self.vocabulary.n_reviews,
            "empty_train_texts": self.empty_train_texts,
            "stop_words": self.stop_words,
        }
        top_terms = {
            topic_key(topic): terms for topic, terms in enumerate(self.leading_terms())
        }
        files.write_json(spark, f"{model_dir}/model.json", metadata)
        files.write_json(spark, f"{model_dir}/topic_terms.json", top_terms)
        files.write_json(spark, f"{model_dir}/topic_names.json", dict(self.topic_names))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TopicModel":
        """Load a saved model and its saved topic names onto the driver; the vocabulary limit bounds its size."""
        metadata = files.read_json(spark, f"{model_dir}/model.json")
        terms = (
            read_table(spark, _TERMS_SCHEMA, f"{model_dir}/terms")
            .toArrow()
            .sort_by("term_id")
        )
        pseudo_counts = list_array_to_matrix(
            terms["pseudo_counts"].combine_chunks(), metadata["n_topics"]
        ).T
        vocabulary = TopicVocabulary(
            terms.drop_columns("pseudo_counts"), metadata["n_reviews"]
        )
        names = files.read_json(spark, f"{model_dir}/topic_names.json")
        return cls(
            metadata["stop_words"],
            vocabulary,
            pseudo_counts,
            names,
            metadata["empty_train_texts"],
        )

    def named(self, topic_names: Mapping[str, str | None]) -> "TopicModel":
        """Return a copy of the model with the given topic names."""
        return replace(self, topic_names=topic_names)

    @property
    def n_topics(self) -> int:
        """The number of topics."""
        return len(self.pseudo_counts)

    @property
    def term_weights(self) -> np.ndarray:
        """Per-topic term probabilities, with shape (n_topics, n_terms)."""
        return self.pseudo_counts / self.pseudo_counts.sum(axis=1, keepdims=True)

    def _by_weight(self) -> np.ndarray:
        return np.argsort(-self.term_weights, axis=1, kind="stable")

    def leading_terms(self, k: int = TOPICS.leading_terms) -> list[list[str]]:
        """Return each topic's top `k` terms by weight, breaking ties in code point order."""
        terms = self.vocabulary.terms
        return [
            [terms[term_id] for term_id in ranking[:k]] for ranking in self._by_weight()
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per topic and term, with `weight`, `term_rank` in the topic and training `occurrences`."""
        topic_ids, term_ids = np.indices(self.pseudo_counts.shape, np.int32).reshape(
            2, -1
        )
        terms = self.vocabulary.table.take(term_ids)
        columns = {
            "topic_id": topic_ids,
            "term_rank": (np.argsort(self._by_weight(), axis=1) + 1)
            .astype(np.int32)
            .ravel(),
            "term": terms["term"],
            "weight": self.term_weights.ravel(),
            "occurrences": terms["occurrences"],
        }
        return spark.createDataFrame(pa.table(columns))

    def mix(self, reviews: DataFrame, text_col: str = "text_raw") -> DataFrame:
        """Add `has_words`, the in-vocabulary term count `known_terms`, and the topic mixture `topic_probs`."""
        exp_elog_beta = exp_dirichlet_expectation(self.pseudo_counts)

        @F.arrow_udf("struct<counts: array<int>, mixture: array<double>>")
        def topic_mixture(bows: pa.Array) -> pa.Array:
            term_ids, counts = bows.flatten()
            mixtures = infer_topic_mixtures(
                exp_elog_beta, term_ids, counts, MIXTURE_STEPS
            )
            return pa.StructArray.from_arrays(
                [counts, matrix_to_list_array(mixtures)], ["counts", "mixture"]
            )

        # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each downstream filter.
        inference_expr = topic_mixture.asNondeterministic()(self.vocabulary.bag())
        output_columns = {
            "has_words": F.size("words") > 0,
            "known_terms": total_count("inferred.counts"),
            "topic_probs": F.col("inferred.mixture"),
        }
        tokenized_df = with_topic_words(reviews, self.stop_words, text_col)
        return (
            tokenized_df.withColumn("inferred", inference_expr)
            .withColumns(output_columns)
            .drop("words", "inferred")
        )

    def assign(self, reviews: DataFrame, text_col: str = "text_raw") -> DataFrame:
        """Add `known_terms`, `topic_probs`, and the dominant topic as `tema_id` and `tema_nombre`."""
        output_columns = {
            "tema_id": F.when(F.col("has_words"), argmax("topic_probs")).otherwise(
                NO_TOPIC_ID
            ),
            "topic_probs": F.expr("if(has_words, topic_probs, array())"),
        }
        assigned_df = (
            self.mix(reviews, text_col).withColumns(output_columns).drop("has_words")
        )
        return assigned_df.withColumn("tema_nombre", self.topic_name("tema_id"))

    def topic_name(self, topic_id_col: str) -> Column:
        """Look up a topic's name, falling back to a numbered label if it has none."""
        names = (
            self.topic_names.get(topic_key(topic)) for topic in range(self.n_topics)
        )
        display_names = [
            f"Tema {topic}" if name is None else name
            for topic, name in enumerate(names)
        ]
        return F.coalesce(
            F.get(F.lit(display_names), topic_id_col), F.lit(NO_TOPIC_NAME)
        )


def _provisional_names(n_topics: int) -> dict[str, str]:
    return {topic_key(topic): PROVISIONAL_NAME for topic in range(n_topics)}


def _init_random_topics(n_topics: int, vocabulary: TopicVocabulary) -> np.ndarray:
    return np.random.default_rng(SEED).gamma(
        100, 0.01, (n_topics, len(vocabulary.table))
    )


def _fit(
    train_df: DataFrame,
    stop_words: Sequence[str],
    init_topics: Callable[[TopicVocabulary], list[np.ndarray]],
) -> list[TopicModel]:
    """Fit the vocabulary, then one model per initial pseudo-count matrix returned by `init_topics`."""
    with cached(
        with_topic_words(train_df, stop_words).select("review_id", "words")
    ) as reviews:
        n_empty = reviews.filter("size(words) = 0").count()
        log.info("%d train texts are empty after stop-word removal", n_empty)
        vocabulary = TopicVocabulary.fit(reviews)
        model_params = init_topics(vocabulary)
        with shards_of(
            vocabulary.bags(reviews),
            busy_shard_count(train_df.sparkSession, vocabulary.n_reviews),
        ) as shards:
            for _ in range(TOPICS.passes if vocabulary.terms else 0):
                model_params = _run_em_iteration(shards, model_params)
    return [
        TopicModel(
            stop_words, vocabulary, params, _provisional_names(len(params)), n_empty
        )
        for params in model_params
    ]


def _run_em_iteration(
    shards: Shards, model_params: list[np.ndarray]
) -> list[np.ndarray]:
    """Return each model's updated pseudo-counts: its prior plus the expected counts over all reviews."""
    exp_elog_betas = [
        exp_dirichlet_expectation(params).astype(np.float32) for params in model_params
    ]
    counts = np.split(
        shards.sum(partial(_expected_counts, exp_elog_betas)),
        np.cumsum([params.size for params in model_params]),
    )
    return [
        1 / len(params) + expected.reshape(params.shape)
        for params, expected in zip(model_params, counts)
    ]


def _expected_counts(
    models: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    totals = [np.zeros(exp_elog_beta.shape) for exp_elog_beta in models]
    for batch in batches:
        for chunk in iter_bow_chunks(batch["term_ids"], batch["counts"]):
            for total, exp_elog_beta in zip(totals, models):
                total += compute_expected_counts(exp_elog_beta, chunk, FIT_STEPS)
    return np.vstack(totals).ravel()
