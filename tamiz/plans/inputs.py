"""Shared job inputs: the prepared corpus of a data directory, and the models fitted on it."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.cluster import materialize, resolve_output_dir
from tamiz.functions.text import has_content
from tamiz.kernels.descent import Weights
from tamiz.kernels.gru import Gru
from tamiz.models import embedding
from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.sequence_classifier import SequenceClassifier
from tamiz.models.store import ModelStore
from tamiz.models.tfidf import Tfidf, with_words
from tamiz.models.topics import TopicModel
from tamiz.models.word_index import WordIndex, word_counts
from tamiz.operators import sampling
from tamiz.operators.corpus import (
    PREPARED_SCHEMA,
    prepare,
    with_tracking_columns,
    upsert,
)
from tamiz.operators.leakage import Leaks
from tamiz.settings import LONG_SEQUENCES, WORD_VECTOR_SIZE, SequenceSettings
from tamiz.sources import deliveries, files
from tamiz.sources.tables import Tables, repartition_if_needed
from tamiz.sources.tensors import collect_tensors
from tamiz.sources.versions import Versions, read_table

log = logging.getLogger(__name__)

INDEX_FOLDER = "token_index"
PREPARED_FOLDER = "prepared"
# Sidecar file with the fingerprints of a prepared table's source tables.
SOURCES_FILE = "sources.json"
# Sidecar file with the lowest value of the source tables' five-point rating scale.
RATINGS_FILE = "ratings.json"
_IMPORTED_ARCHITECTURE = Gru(skip_padding=False)


def model_store(spark: SparkSession, output_dir: str | None) -> ModelStore:
    """Return the model store for a job's output directory."""
    return ModelStore(spark, resolve_output_dir(spark, output_dir))


class Inputs:
    """Datasets and models derived from a data directory. All models are fitted on the train split only."""

    def __init__(
        self, spark: SparkSession, data_dir: str, prepared_df: DataFrame | None = None
    ):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self._prepared = prepared_df

    @cached_property
    def _prepared_version(self) -> str | None:
        return Versions(self.spark, f"{self.tables.folder}/{PREPARED_FOLDER}").newest()

    def _recorded(self, filename: str) -> dict:
        path = f"{self._prepared_version}/{filename}"
        return (
            files.read_json(self.spark, path)
            if self._prepared_version and files.exists(self.spark, path)
            else {}
        )

    @cached_property
    def lowest_label(self) -> int:
        """The lowest label: 0, or 1 if the latest prepared table used a 1-5 scale, even if that table is stale."""
        return self._recorded(RATINGS_FILE).get("lowest_label", 0)

    @cached_property
    def _published(self) -> tuple[str | None, dict]:
        if not (version_dir := self._prepared_version):
            return None, {}
        fingerprints = self._recorded(SOURCES_FILE)
        if not fingerprints or fingerprints != self.tables.fingerprints(fingerprints):
            log.warning(
                "%s is out of date, so reviews_raw is read instead; run prepare_reviews again",
                version_dir,
            )
            return None, {}
        log.info(
            "reading %s, which was prepared from %s",
            version_dir,
            " and ".join(fingerprints),
        )
        return f"{version_dir}/reviews", fingerprints

    @property
    def published_path(self) -> str | None:
        """The path of the table `prepare_reviews` published in the data directory, or None if missing or stale."""
        return self._published[0]

    def read_prepared(self, for_text_work: bool) -> DataFrame:
        """Return the valid reviews of all splits, cleaned and labelled. `for_text_work` partitions them across all cores.

        A DataFrame passed to the constructor is returned as is. Otherwise, read the published table, which
        allows partition pruning by split, or fall back to preparing the raw corpus.
        """
        if self._prepared is not None:
            return self._prepared
        if path := self.published_path:
            published_df = read_table(self.spark, PREPARED_SCHEMA, path)
            return (
                repartition_if_needed(published_df, path)
                if for_text_work
                else published_df
            )
        read_source = self.tables.read_spread if for_text_work else self.tables.read
        return prepare(read_source("reviews_raw"), self.lowest_label)

    @cached_property
    def prepared(self) -> DataFrame:
        """The prepared reviews of all splits, partitioned for text processing."""
        return self.read_prepared(for_text_work=True)

    @property
    def train(self) -> DataFrame:
        """The train split, used to fit models."""
        return self.prepared.filter("split = 'train'")

    @property
    def validation(self) -> DataFrame:
        """The validation split, used for early stopping and hyperparameter tuning."""
        return self.prepared.filter("split = 'validation'")

    @property
    def test(self) -> DataFrame:
        """The full test split, including leaked reviews."""
        return self.prepared.filter("split = 'test'")

    @property
    def held_out(self) -> DataFrame:
        """The validation and test splits."""
        return self.prepared.filter("split IN ('validation', 'test')")

    def merged(self) -> DataFrame:
        """Upsert the accepted delivery records into the raw corpus, adding each review's `line_id` and `status`."""
        updates_df = deliveries.accepted(
            deliveries.parse_delivery_lines(self.tables.read_spread("delivery_lines"))
        )
        return upsert(
            with_tracking_columns(self.tables.read_spread("reviews_raw")), updates_df
        )

    def merged_raw(self) -> DataFrame:
        """Return the merged corpus with the `reviews_raw` schema."""
        return self.merged().drop("line_id", "status")

    def before_deliveries(self) -> "Inputs":
        """Return inputs based on `reviews_raw` only, even if the published table includes the deliveries."""
        if "delivery_lines" not in self._published[1]:
            return self
        return self._over(self.tables.read_spread("reviews_raw"))

    def after_deliveries(self) -> "Inputs":
        """Return inputs based on the merged corpus."""
        return self._over(self.merged_raw())

    def _over(self, raw_df: DataFrame) -> "Inputs":
        return Inputs(
            self.spark, self.tables.folder, prepare(raw_df, self.lowest_label)
        )

    def balanced_sample(self) -> sampling.StratifiedSample:
        """Draw a class-balanced sample with the sizes configured in `sample_sizes`."""
        return sampling.draw_stratified_sample(
            self.read_prepared(for_text_work=False), self.tables.sample_sizes()
        )

    def only_balanced(self) -> "Inputs":
        """Return inputs restricted to the balanced sample."""
        n_partitions = self.spark.sparkContext.defaultParallelism
        return Inputs(
            self.spark,
            self.tables.folder,
            self.balanced_sample().reviews.repartition(n_partitions, "review_id"),
        )

    def with_less_train(self, downsample_factor: int) -> "Inputs":
        """Return inputs with the train split downsampled by `downsample_factor`."""
        sample_filter = (F.col("split") != "train") | sampling.sample_one_in(
            downsample_factor
        )
        return Inputs(
            self.spark, self.tables.folder, self.prepared.filter(sample_filter)
        )

    def leaks_into_test(self) -> Leaks:
        """Find the test reviews whose text also appears in the train split, and log their count."""
        leaks = Leaks.exact(self.test, self.train)
        level = logging.WARNING if (n_leaked := leaks.count()) else logging.INFO
        log.log(
            level,
            "%d test reviews have a train text and are left out of the leak-free test set",
            n_leaked,
        )
        return leaks

    def leak_free_test(self) -> DataFrame:
        """Return the test split without leaked reviews, materialized for reuse across all model evaluations."""
        return materialize(self.leaks_into_test().removed())

    def submissions(self, *extra_columns: str) -> DataFrame:
        """Return the deduplicated submissions with their id, text and `extra_columns`."""
        # Joins infer this filter on their own branch; applying it up front lets all branches reuse one shuffle.
        submissions_df = self.tables.read_spread("submissions").filter(
            "submission_id IS NOT NULL"
        )
        # Duplicates are identical, so deduplicating by id is enough. Scoring then reuses this partitioning.
        return submissions_df.select(
            "submission_id", "text", *extra_columns
        ).dropDuplicates(["submission_id"])

    def readable_submissions(self, *extra_columns: str) -> DataFrame:
        """Return the submissions whose text is neither null nor blank."""
        return self.submissions(*extra_columns).filter(has_content("text"))

    def tfidf(self) -> Tfidf:
        """Fit only the TF-IDF vocabulary."""
        return Tfidf.fit(with_words(self.train), [self.train.count()])

    def naive_bayes(self) -> NaiveBayes:
        """Fit TF-IDF and Naive Bayes."""
        return NaiveBayes.fit(self.train)

    def topic_model(self) -> TopicModel:
        """Fit the topic model and its vocabulary."""
        return TopicModel.fit(self.train, self.tables.stop_words())

    def word_index(self, settings: SequenceSettings = LONG_SEQUENCES) -> WordIndex:
        """Fit the neural models' word index."""
        return WordIndex.of(word_counts(self.train), settings)

    def indexed_vectors(
        self, settings: SequenceSettings = LONG_SEQUENCES
    ) -> tuple[WordIndex, Weights]:
        """Fit the word index and look up its pretrained vectors."""
        return self._with_vectors(self.word_index(settings))

    def _with_vectors(self, index: WordIndex) -> tuple[WordIndex, Weights]:
        vectors = embedding.load_pretrained_weights(
            index, self.tables.read_spread("word_vector_lines")
        )
        log.info(
            "%.1f%% of the indexed words have a pretrained vector",
            embedding.coverage_pct(vectors),
        )
        return index, vectors

    def checked_network(self) -> Weights:
        """Load and validate the `network_weights` tensors. Jobs call this before fitting to fail fast."""
        return collect_tensors(
            self.tables.read("network_weights"),
            _IMPORTED_ARCHITECTURE.shapes(WORD_VECTOR_SIZE),
        )

    def imported_gru(
        self, weights: Weights, settings: SequenceSettings = LONG_SEQUENCES
    ) -> SequenceClassifier:
        """Build a GRU from externally trained weights, using this corpus's word index and vectors."""
        return self.imported_gru_over(weights, self.word_index(settings))

    def imported_gru_over(
        self, weights: Weights, index: WordIndex
    ) -> SequenceClassifier:
        """Build a GRU from externally trained weights, using the given word index and its pretrained vectors."""
        return SequenceClassifier(
            _IMPORTED_ARCHITECTURE, *self._with_vectors(index), weights
        )
