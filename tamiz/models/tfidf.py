"""Unigram and bigram TF-IDF with sublinear TF, smoothed IDF and per-review L2 normalisation.

The vocabulary is unbounded, so it stays in a distributed table and never becomes a Python object.
Multiple vocabularies, each with its own scope of reviews, can be fitted and applied in the same passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamiz.cluster import compute_num_partitions
from tamiz.functions.text import tokenize_classic
from tamiz.kernels.term_blocks import Block
from tamiz.operators.lookup import Lookup
from tamiz.operators.terms import ReviewBlocks, distinct_terms, flags, term_frequencies
from tamiz.settings import CLASS_IDS, CLASSIC_PRUNING, PruningSettings

_REVIEWS_PER_TASK = 50_000


@dataclass(frozen=True)
class FitScope:
    """The input to one fit: a SQL predicate on `review_id` and a maximum n-gram length."""

    reviews: str = "true"
    max_ngram: int = 2


def with_words(reviews: DataFrame, text_col: str = "text_raw") -> DataFrame:
    """Replace the text column with a `words` column from the classic tokenizer."""
    return reviews.withColumn("words", tokenize_classic(text_col)).drop(text_col)


def build_labelled_blocks(
    reviews: DataFrame, scopes: Sequence[FitScope]
) -> ReviewBlocks:
    """Store each review's `words`, class label and per-scope `in_scope_i` flags in blocks."""
    scope_flags = flags(
        {f"in_scope_{i}": scope.reviews for i, scope in enumerate(scopes)}
    )
    return ReviewBlocks.of(
        reviews.selectExpr(
            "words", "coalesce(sentiment_id, -1) AS sentiment_id", *scope_flags
        )
    )


def review_partitioning(spark: SparkSession, n_reviews: int) -> tuple[int, str]:
    """Return the partition count and key for `Tfidf.weigh`. Input partitioned this way is not shuffled again."""
    return compute_num_partitions(spark, n_reviews, _REVIEWS_PER_TASK), "review_id"


@dataclass(frozen=True)
class Tfidf:
    """Fitted vocabularies. Scope i has `doc_freq_i` and `idf_i`; the IDF is null for out-of-vocabulary terms.

    Each term also has a numeric surrogate key, `term_key`, which is cheaper to sort and shuffle than its text.
    """

    terms: Lookup
    n_reviews: Sequence[int]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_reviews: Sequence[int],
        scopes: Sequence[FitScope] = (FitScope(),),
        pruning: PruningSettings = CLASSIC_PRUNING,
    ) -> "Tfidf":
        """Fit on the `words` column of `train_df`. `n_reviews[i]` is the row count of scope i."""
        doc_freq_exprs = (
            F.expr(f"count_if({scope.reviews}) AS doc_freq_{i}")
            for i, scope in enumerate(scopes)
        )
        return cls._of_counts(
            distinct_terms(train_df).groupBy("term").agg(*doc_freq_exprs),
            n_reviews,
            scopes,
            pruning,
        )

    @classmethod
    def fit_blocks(
        cls, blocks: ReviewBlocks, n_reviews: Sequence[int], scopes: Sequence[FitScope]
    ) -> "Tfidf":
        """Like `fit`, but on the output of `build_labelled_blocks` for the same scopes."""
        renames = {f"in_scope_{i}": f"doc_freq_{i}" for i in range(len(scopes))}
        doc_freqs = (
            blocks.counts(list(renames)).drop("occurrences").withColumnsRenamed(renames)
        )
        return cls._of_counts(doc_freqs, n_reviews, scopes, CLASSIC_PRUNING)

    @classmethod
    def _of_counts(
        cls,
        doc_freqs: DataFrame,
        n_reviews: Sequence[int],
        scopes: Sequence[FitScope],
        pruning: PruningSettings,
    ) -> "Tfidf":
        idf_exprs = []
        for i, (scope, n) in enumerate(zip(scopes, n_reviews)):
            in_vocabulary = f"doc_freq_{i} BETWEEN {pruning.min_reviews} AND {pruning.max_reviews(n)}"
            if scope.max_ngram == 1:
                in_vocabulary += " AND NOT contains(term, ' ')"
            idf_exprs.append(
                f"if({in_vocabulary}, ln({1 + n} / (1 + doc_freq_{i})) + 1, NULL) AS idf_{i}"
            )
        idf_df = doc_freqs.selectExpr("*", *idf_exprs)
        in_any_scope = " OR ".join(f"idf_{i} IS NOT NULL" for i in range(len(scopes)))
        terms_df = idf_df.filter(in_any_scope).withColumn(
            "term_key", F.monotonically_increasing_id()
        )
        return cls(Lookup.of(terms_df, "term", frequency="doc_freq_0"), n_reviews)

    def vocabulary(self, scope: int = 0) -> DataFrame:
        """Return `term`, `doc_freq` and `idf` for one scope."""
        columns = ("term", f"doc_freq_{scope} AS doc_freq", f"idf_{scope} AS idf")
        return self.terms.rows.selectExpr(*columns).filter("idf IS NOT NULL")

    def weigh(self, reviews: DataFrame) -> DataFrame:
        """Return one row per `review_id` and in-vocabulary term of `words`, with `tf` and a `weight_i` per scope."""
        partitioning = review_partitioning(reviews.sparkSession, max(self.n_reviews))
        tf_df = self.terms.join(
            reviews, "inner", expand=term_frequencies, cluster_by=partitioning
        )
        raw_df = tf_df.selectExpr(
            "*",
            *(
                f"{raw_weight_sql(f'idf_{i}')} AS weight_{i}"
                for i in range(len(self.n_reviews))
            ),
        )
        window = Window.partitionBy("review_id")
        weights = {
            f"weight_{i}": F.col(f"weight_{i}") for i in range(len(self.n_reviews))
        }
        return raw_df.withColumns(
            {name: w / F.sqrt(F.sum(w * w).over(window)) for name, w in weights.items()}
        )

    def class_sums(self, blocks: ReviewBlocks) -> DataFrame:
        """Sum the weights from `weigh` by `term_key` and class over the reviews in each scope i, as `sums_i`.

        Each block from `build_labelled_blocks` receives its terms' IDFs and is weighted and aggregated in one task.
        """
        scope_ids = range(len(self.n_reviews))

        def aggregate_block(block: Block, entries: pa.Table) -> pa.Table:
            sums = {"term_key": entries["term_key"]}
            slots = entries["slot"].to_numpy()
            for i in scope_ids:
                weights = block.weights(block.per_cell(entries, f"idf_{i}"))
                labels = np.where(
                    block.column(f"in_scope_{i}"), block.column("sentiment_id"), -1
                )
                sums |= {
                    f"sum_{i}_{c}": block.sums(weights, labels == c)[slots]
                    for c in CLASS_IDS
                }
            return pa.table(sums)

        schema = ", ".join(
            [
                "term_key BIGINT",
                *(f"sum_{i}_{c} DOUBLE" for i in scope_ids for c in CLASS_IDS),
            ]
        )
        sum_exprs = (
            F.array(*(F.sum(f"sum_{i}_{c}") for c in CLASS_IDS)).alias(f"sums_{i}")
            for i in scope_ids
        )
        idf_lookup = replace(
            self.terms,
            rows=self.terms.rows.drop(*(f"doc_freq_{i}" for i in scope_ids[1:])),
        )
        return (
            blocks.with_entries(idf_lookup, aggregate_block, schema)
            .groupBy("term_key")
            .agg(*sum_exprs)
        )


def raw_weight_sql(idf_col: str) -> str:
    """Return the SQL expression for a term's TF-IDF weight before L2 normalisation."""
    return f"(if(tf = 1, 1D, 1 + ln(tf)) * {idf_col})"
