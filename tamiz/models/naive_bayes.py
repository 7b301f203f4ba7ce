"""Multinomial Naive Bayes on TF-IDF weights, stored as a term table and a few aggregate totals."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tamiz.cluster import materialize
from tamiz.errors import InvalidInput
from tamiz.functions.classes import build_class_array, normalise_weights, odds
from tamiz.kernels.term_blocks import Block
from tamiz.models.tfidf import (
    FitScope,
    Tfidf,
    build_labelled_blocks,
    raw_weight_sql,
    review_partitioning,
    with_words,
)
from tamiz.operators.broadcasts import estimate_size_bytes, flat_size_bytes
from tamiz.operators.lookup import Clustering, Lookup
from tamiz.operators.ranking import top_per_group
from tamiz.operators.terms import ReviewBlocks, term_frequencies
from tamiz.settings import CLASS_IDS, NAIVE_BAYES
from tamiz.sources import files
from tamiz.sources.versions import read_table

_TERMS_SCHEMA = "term STRING, doc_freq BIGINT, idf DOUBLE, weight_sums ARRAY<DOUBLE>"
# If the reviews or the vocabulary are smaller than this, a per-term join is faster than materializing blocks.
_BYTES_WORTH_BLOCKS = 8 * 2**20


@dataclass(frozen=True)
class FitTotals:
    """Model-level statistics that are not specific to any term."""

    class_reviews: list[int]
    class_weights: list[float]
    n_terms: int
    term_bytes: int


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted multinomial Naive Bayes model.

    Models fitted together share the `terms` table. Each has its own struct `column` holding a term's
    `doc_freq`, `idf` and per-class `weight_sums`, or null if the term is not in its vocabulary.
    Only sums are stored. Probabilities are derived from them, so `alpha` can change without a refit.
    """

    name: ClassVar[str] = NAIVE_BAYES

    terms: DataFrame
    column: str
    totals: FitTotals
    alpha: float = 1.0

    @classmethod
    def fit(cls, train: DataFrame) -> "NaiveBayes":
        """Fit the vocabulary, IDF and model on prepared reviews."""
        return cls.fit_many(train, [FitScope()])[0]

    @classmethod
    def fit_many(
        cls, train: DataFrame, scopes: Sequence[FitScope]
    ) -> list["NaiveBayes"]:
        """Fit one model per scope, all in the same two passes over the terms."""
        class_reviews = _count_reviews_per_class(train, scopes)
        n_reviews = [sum(counts) for counts in class_reviews]
        blocks = build_labelled_blocks(
            with_words(train.select("review_id", "sentiment_id", "text_raw")), scopes
        )
        terms = materialize(
            _sum_term_weights(blocks, Tfidf.fit_blocks(blocks, n_reviews, scopes))
        )
        columns = terms.columns[1:]
        totals = terms.agg(*map(_aggregate_term_totals, columns)).first()
        return [
            cls(terms, column, FitTotals(counts, *totals[column]))
            for column, counts in zip(columns, class_reviews)
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the vocabulary, IDF and model to a new folder."""
        self.vocabulary().write.parquet(f"{folder}/terms")
        files.write_json(
            spark,
            f"{folder}/model.json",
            {"alpha": self.alpha, "totals": asdict(self.totals)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NaiveBayes":
        """Load a saved model."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        terms = read_table(spark, _TERMS_SCHEMA, f"{folder}/terms")
        nested_terms = terms.selectExpr(
            "term", "struct(doc_freq, idf, weight_sums) AS fit"
        )
        return cls(
            nested_terms, "fit", FitTotals(**metadata["totals"]), metadata["alpha"]
        )

    def vocabulary(self) -> DataFrame:
        """Return one row per term, with `doc_freq`, `idf` and per-class `weight_sums`."""
        return self.terms.where(F.isnotnull(self.column)).select(
            "term", f"{self.column}.*"
        )

    def table(self) -> DataFrame:
        """Return the model in long format: one row per term and class seen in training."""
        exploded = self.vocabulary().select(
            "term",
            self._log_probs("weight_sums").alias("log_probs"),
            F.posexplode("weight_sums").alias("sentiment_id", "weight_sum"),
        )
        return exploded.where(
            F.col("sentiment_id").isin(self._trained_classes())
        ).select(
            "sentiment_id",
            "term",
            "weight_sum",
            F.get("log_probs", "sentiment_id").alias("log_prob"),
            F.get(build_class_array(self._log_prior), "sentiment_id").alias(
                "log_prior"
            ),
        )

    def telling_terms(self, k: int) -> DataFrame:
        """Return the top `k` terms per class, ranked by log-probability margin over the best other class."""
        trained_classes = self._trained_classes()

        def margin_sql(c: int) -> str:
            other_log_probs = ", ".join(
                f"log_probs[{other}]" for other in trained_classes if other != c
            )
            return (
                f"log_probs[{c}] - array_max(array({other_log_probs}))"
                if c in trained_classes and other_log_probs
                else "double(NULL)"
            )

        margins = (
            self.vocabulary()
            .withColumn("log_probs", self._log_probs("weight_sums"))
            .select(
                "term",
                "doc_freq",
                F.posexplode(build_class_array(margin_sql)).alias(
                    "sentiment_id", "margin"
                ),
            )
            .where("margin IS NOT NULL")
        )
        # Round so that terms with equal sums tie regardless of floating-point summation order.
        ranked = top_per_group(
            margins,
            "sentiment_id",
            [F.round("margin", 9).desc(), "term"],
            k,
            "term_rank",
        )
        return ranked.select("sentiment_id", "term_rank", "term", "margin", "doc_freq")

    def classify(
        self, reviews: DataFrame, text: str = "text_raw", output: str = "probabilities"
    ) -> DataFrame:
        """Replace the text column with an array of class probabilities, or the priors if no term is known.

        The other columns of `reviews` must uniquely identify each row and should be small: they form the
        grouping key used to aggregate each review's terms.
        """
        return self.classify_with_each({output: self}, reviews, text)

    def classify_words(
        self, rows: DataFrame, output: str = "probabilities"
    ) -> DataFrame:
        """Like `classify`, for rows that already have `words` from the classic tokenizer instead of text."""
        return self._classify_words({output: self}, rows)

    @staticmethod
    def classify_with_each(
        models: Mapping[str, "NaiveBayes"], reviews: DataFrame, text: str = "text_raw"
    ) -> DataFrame:
        """Like `classify`, with one output column per named model. All must come from the same `fit_many` call."""
        return NaiveBayes._classify_words(models, with_words(reviews, text))

    def explain(self, reviews: DataFrame, k: int, text: str = "text_raw") -> DataFrame:
        """Replace the text with its predicted class, the runner-up, and the top `k` `terms` contributing to the `margin`.

        The margin is the difference between the two log scores: `prior_margin` plus one contribution per known term.
        Only terms that favour the predicted class are listed, with ties broken by term. A single-class model has no
        runner-up. The other columns form the grouping key, as in `classify`.
        """
        # Per-term evidence is much larger than the text, so partition by review first to avoid shuffling it.
        n_partitions, _ = review_partitioning(reviews.sparkSession, reviews.count())
        partitioning = n_partitions, *reviews.drop(text).columns
        reviews = with_words(reviews.repartition(*partitioning), text)
        weight = raw_weight_sql("own_idf")
        evidence = F.struct(
            "term", build_class_array(lambda c: f"{weight} * own_{c}").alias("parts")
        )
        aggregated = self._with_entries({"own": self}, reviews, partitioning).agg(
            self._scores("own").alias("scores"),
            F.expr(f"sqrt(sum({weight} * {weight})) AS length"),
            F.collect_list(F.when(F.isnotnull("own_idf"), evidence)).alias("evidence"),
            F.count("term").alias("n_terms"),
        )
        class_sort_keys = ", ".join(
            f"struct(-scores[{c}] AS cost, {c} AS id)" for c in self._trained_classes()
        )
        ranked = aggregated.selectExpr(
            "*", f"sort_array(array({class_sort_keys})).id AS ids"
        ).withColumns(
            {
                "predicted_id": F.get("ids", 0),
                "runner_up_id": F.get("ids", 1),
                "priors": build_class_array(self._log_prior),
            }
        )

        def compute_margin(class_values: Column | str) -> Column:
            return F.get(class_values, "predicted_id") - F.get(
                class_values, "runner_up_id"
            )

        def compute_contribution(term_evidence: Column) -> Column:
            gain = compute_margin(term_evidence["parts"]) / F.col("length")
            return F.struct(
                (-F.round(gain, 9)).alias("cost"),
                term_evidence["term"].alias("term"),
                gain.alias("gain"),
            )

        supporting_terms = F.filter(
            F.transform("evidence", compute_contribution), lambda term: term["cost"] < 0
        )
        return ranked.withColumn(
            "reasons", F.slice(F.sort_array(supporting_terms), 1, k)
        ).select(
            *reviews.drop("words").columns,
            "predicted_id",
            "runner_up_id",
            compute_margin("scores").alias("margin"),
            compute_margin("priors").alias("prior_margin"),
            F.size("evidence").alias("known_terms"),
            F.expr("int(n_terms) - size(evidence) AS unknown_terms"),
            F.col("reasons.term").alias("terms"),
            F.col("reasons.gain").alias("contributions"),
        )

    @staticmethod
    def _lookup(models: Mapping[str, "NaiveBayes"]) -> Lookup:
        """Build a lookup of each model's `_entries`, keyed by term."""
        return NaiveBayes._by_term(
            models, [entry for name in models for entry in models[name]._entries(name)]
        )

    @staticmethod
    def _by_term(
        models: Mapping[str, "NaiveBayes"], value_columns: Sequence[Column]
    ) -> Lookup:
        """Build a lookup of flat columns over the union of the models' vocabularies."""
        fits = {model.column: model.totals for model in models.values()}
        terms = next(iter(models.values())).terms.dropna("all", subset=list(fits))
        columns = ["term", *value_columns]
        entries = terms.select(
            *columns,
            F.coalesce(*(f"{column}.doc_freq" for column in fits)).alias("_doc_freq"),
        )
        n_bytes = sum(
            flat_size_bytes(fit.n_terms, fit.term_bytes, len(columns))
            for fit in fits.values()
        )
        return Lookup(entries, "term", n_bytes, frequency="_doc_freq")

    @staticmethod
    def _with_entries(
        models: Mapping[str, "NaiveBayes"],
        reviews: DataFrame,
        cluster_by: Clustering | None = None,
    ) -> GroupedData:
        """Join the reviews' terms to each model's `_entries` and group by review."""
        lookup = NaiveBayes._lookup(models)
        joined = lookup.join(
            reviews,
            expand=partial(term_frequencies, keep_empty=True),
            cluster_by=cluster_by,
        )
        return joined.groupBy(
            *(column for column in reviews.columns if column != "words")
        )

    @staticmethod
    def _classify_words(
        models: Mapping[str, "NaiveBayes"], reviews: DataFrame
    ) -> DataFrame:
        lookup = NaiveBayes._lookup(models)
        if (
            lookup.is_small and lookup.n_bytes < _BYTES_WORTH_BLOCKS
        ) or estimate_size_bytes(reviews) < _BYTES_WORTH_BLOCKS:
            scores = (model._scores(name).alias(name) for name, model in models.items())
            scored = NaiveBayes._with_entries(models, reviews).agg(*scores)
        else:
            scored = NaiveBayes._score_blocks(models, reviews)
        return scored.withColumns({name: odds(name) for name in models}).withColumns(
            {name: normalise_weights(name) for name in models}
        )

    @staticmethod
    def _score_blocks(
        models: Mapping[str, "NaiveBayes"], reviews: DataFrame
    ) -> DataFrame:
        """Compute each model's `_scores`, looking up each term once per block of reviews instead of once per review.

        Only the IDF and weight sums of each fit are transferred. Models that differ only in smoothing share them.
        """
        keys = reviews.drop("words")
        model_names = list(models)
        fit_columns = sorted({model.column for model in models.values()})
        fields = {"idf": "idf"} | {c: f"weight_sums[{c}]" for c in CLASS_IDS}
        value_columns = [
            F.expr(f"{fit}.{field} AS _{fit}_{suffix}")
            for fit in fit_columns
            for suffix, field in fields.items()
        ]
        sum_columns = [
            f"{name}_{suffix}"
            for name in model_names
            for suffix in ("squares", *CLASS_IDS)
        ]
        schema = keys.withColumns(
            {column: F.expr("double(NULL)") for column in sum_columns}
        ).schema
        arrow_schema = to_arrow_schema(schema)

        def apply_smoothing(entries: DataFrame) -> DataFrame:
            for fit in fit_columns:
                sums = F.array(*(f"_{fit}_{c}" for c in CLASS_IDS)).alias("weight_sums")
                entries = entries.withColumn(
                    fit, F.struct(F.col(f"_{fit}_idf").alias("idf"), sums)
                )
            return entries.select(
                "block",
                "slot",
                *(
                    entry
                    for name in model_names
                    for entry in models[name]._entries(name)
                ),
            )

        def sum_per_review(block: Block, entries: pa.Table) -> pa.Table:
            review_sums = pa.table(block.reviews.drop_columns("words"))
            for name in model_names:
                weights = block.raw_weights(block.per_cell(entries, f"{name}_idf"))
                for suffix in ("squares", *CLASS_IDS):
                    factors = (
                        weights
                        if suffix == "squares"
                        else block.per_cell(entries, f"{name}_{suffix}")
                    )
                    review_sums = review_sums.append_column(
                        f"{name}_{suffix}",
                        pa.array(block.per_review(weights * factors)),
                    )
            # Timestamps arrive in the session time zone and must be returned in UTC.
            return review_sums.cast(arrow_schema)

        def aggregate_scores(name: str) -> Column:
            log_prior = models[name]._log_prior
            norm = f"nullif(sqrt(sum({name}_squares)), 0)"
            return build_class_array(
                lambda c: f"{log_prior(c)} + coalesce(sum({name}_{c}) / {norm}, 0)"
            ).alias(name)

        sums = ReviewBlocks.of(reviews).with_entries(
            NaiveBayes._by_term(models, value_columns),
            sum_per_review,
            schema,
            apply_smoothing,
        )
        return sums.groupBy(*keys.columns).agg(*map(aggregate_scores, model_names))

    def _trained_classes(self) -> list[int]:
        return [c for c in CLASS_IDS if self.totals.class_reviews[c]]

    def _log_prior(self, class_id: int) -> str:
        prior = self.totals.class_reviews[class_id] / sum(self.totals.class_reviews)
        return f"double('{math.log(prior) if prior else -math.inf}')"

    def _log_probs(self, weight_sums: str) -> Column:
        denominators = [
            weight + self.alpha * self.totals.n_terms
            for weight in self.totals.class_weights
        ]
        return build_class_array(
            lambda c: f"ln(try_divide({weight_sums}[{c}] + {self.alpha}D, {denominators[c]}D))"
        )

    def _entries(self, prefix: str) -> list[Column]:
        """Return the flat per-term columns needed for scoring: `<prefix>_idf` and one log probability per class."""
        log_probs = self._log_probs(f"{self.column}.weight_sums")
        idf = F.col(f"{self.column}.idf").alias(f"{prefix}_idf")
        return [idf, *(log_probs[c].alias(f"{prefix}_{c}") for c in CLASS_IDS)]

    def _scores(self, prefix: str) -> Column:
        """Aggregate a review's terms and their `_entries` into log scores, applying L2 normalization after summing."""
        weight = raw_weight_sql(f"{prefix}_idf")
        norm = f"sqrt(sum({weight} * {weight}))"
        return build_class_array(
            lambda c: f"{self._log_prior(c)} + coalesce(sum({weight} * {prefix}_{c}) / {norm}, 0)"
        )


def _count_reviews_per_class(
    reviews: DataFrame, scopes: Sequence[FitScope]
) -> list[list[int]]:
    def count_in_scope(scope: FitScope) -> Column:
        return build_class_array(
            lambda c: f"count_if(({scope.reviews}) AND sentiment_id = {c})"
        )

    counts = list(reviews.agg(*map(count_in_scope, scopes)).first())
    if not all(map(sum, counts)):
        raise InvalidInput("there are no train reviews to fit Naive Bayes on")
    return counts


def _sum_term_weights(blocks: ReviewBlocks, tfidf: Tfidf) -> DataFrame:
    """Build the models' shared `terms` table, with one `fit_i` column per scope."""

    def build_fit_column(i: int) -> Column:
        fields = f"doc_freq_{i} AS doc_freq, idf_{i} AS idf, sums_{i} AS weight_sums"
        return F.expr(f"if(idf_{i} IS NULL, NULL, struct({fields})) AS fit_{i}")

    fit_indices = range(len(tfidf.n_reviews))
    return (
        tfidf.class_sums(blocks)
        .join(tfidf.terms.rows, "term_key")
        .select("term", *map(build_fit_column, fit_indices))
    )


def _aggregate_term_totals(column: str) -> Column:
    """Aggregate one model's class weights, term count and total term size in bytes."""
    class_weights = build_class_array(
        lambda c: f"coalesce(sum({column}.weight_sums[{c}]), 0)"
    )
    term_bytes = F.expr(
        f"coalesce(sum(octet_length(term)) FILTER (WHERE {column} IS NOT NULL), 0)"
    )
    return F.struct(class_weights, F.count(column), term_bytes).alias(column)
