"""Artifact store for saved models and the releases that pin which versions are used together.

Every model is published as an immutable version. A release is published last; it pins one version
of each model and records their metrics and the champion. Scoring reads only releases, so it never
sees a mix of two training runs, and an interrupted run has no effect on it.

Topic names are versioned separately from their model, and scoring always reads the latest. New names
can be published manually, by a refit, or by a change to the data folder's `topic_names` table.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tamiz.cluster import run_concurrently
from tamiz.errors import MissingArtifact
from tamiz.models.assessment import build_champion_record, evaluate
from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.scorer import Scorer
from tamiz.models.sequence_classifier import SequenceClassifier
from tamiz.models.topics import TopicModel
from tamiz.models.training import TrainingResult
from tamiz.sources import files, metric_files
from tamiz.sources.metric_files import model_slug
from tamiz.sources.tables import Tables
from tamiz.sources.versions import Versions

log = logging.getLogger(__name__)

Model = TypeVar("Model", NaiveBayes, SequenceClassifier, TopicModel)
# Writes extra files to a model's folder. Receives the reloaded model and the folder path.
AttachCallback = Callable[[Model, str], None]

# Scored before a training run's release is published, to verify that it loads and returns predictions.
SMOKE_TEST_TEXTS = (
    "Muy contenta con la cafetera: silenciosa y fácil de limpiar.",
    "La cremallera se rompió el primer día y nadie me contesta.",
    "Ni bien ni mal; hace su función, aunque el envío tardó.",
    "Fatal",
)


class SavedModel(NamedTuple, Generic[Model]):
    """A model loaded from the store and its version, which is a path relative to the artifact folder."""

    model: Model
    version: str


@dataclass(frozen=True)
class ModelStore:
    """Manages the versioned models and releases in an artifact folder."""

    spark: SparkSession
    folder: str

    @property
    def releases(self) -> Versions:
        """The published releases."""
        return Versions(self.spark, f"{self.folder}/releases")

    @property
    def runs_dir(self) -> str:
        """The snapshot directory for long training runs."""
        return f"{self.folder}/runs"

    def _versions(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.folder}/{model_slug(name)}")

    def save(self, model: Model, *callbacks: AttachCallback) -> SavedModel[Model]:
        """Write a new model version, reload it, and run the attachment callbacks before publishing it."""
        with self._versions(model.name).publish() as path:
            model.save(self.spark, path)
            loaded = type(model).load(self.spark, path)
            for callback in callbacks:
                callback(loaded, path)
        return SavedModel(loaded, path.removeprefix(f"{self.folder}/"))

    def save_trained(
        self, result: TrainingResult, *callbacks: AttachCallback
    ) -> SavedModel[SequenceClassifier]:
        """Publish the model from a training run's best epoch, along with the run's schedule and learning curves."""

        def attach_history(_: SequenceClassifier, path: str) -> None:
            history = {
                "best_epoch": result.best_epoch,
                "steps": result.steps,
                **asdict(result.schedule),
            }
            history |= {
                "train_reviews": result.train_reviews,
                "val_reviews": result.val_reviews,
            }
            history["epochs"] = [epoch._asdict() for epoch in result.history]
            files.write_json(self.spark, f"{path}/history.json", history)

        return self.save(result.model, attach_history, *callbacks)

    def latest(self, model_cls: type[Model], name: str) -> SavedModel[Model]:
        """Load the latest version of the named model."""
        path = self._versions(name).latest()
        return SavedModel(
            model_cls.load(self.spark, path), path.removeprefix(f"{self.folder}/")
        )

    def load_or_fit(
        self, model_cls: type[Model], name: str, fit: Callable[[], Model]
    ) -> SavedModel[Model]:
        """Load the latest version of the named model, or fit and save one if none exists."""
        return (
            self.latest(model_cls, name)
            if self._versions(name).newest()
            else self.save(fit())
        )

    def publish_names(
        self, topics_path: str, names: Mapping[str, str | None], table: Mapping | None
    ) -> None:
        """Publish new names for a saved topic model. They apply until the `topic_names` table differs from `table`."""
        with Versions(self.spark, f"{topics_path}/names").publish() as path:
            files.write_json(
                self.spark, f"{path}/names.json", {"names": dict(names), "table": table}
            )

    def named_topics(
        self,
        topics: SavedModel[TopicModel],
        tables: Tables | None = None,
        renamed: Mapping[str, str] | None = None,
    ) -> TopicModel:
        """Return the topic model with its latest names, after publishing any changes from `tables` and `renamed`."""
        path = f"{self.folder}/{topics.version}"
        latest_path = Versions(self.spark, f"{path}/names").newest()
        defaults = {"names": topics.model.topic_names, "table": None}
        stored = current = (
            files.read_json(self.spark, f"{latest_path}/names.json")
            if latest_path
            else defaults
        )
        if (
            tables
            and (table := tables.topic_names(topics.model.n_topics)) != stored["table"]
        ):
            current = {"names": table, "table": table}
        if renamed:
            current = current | {"names": {**current["names"], **renamed}}
        if current != stored:
            self.publish_names(path, **current)
        return topics.model.named(current["names"])

    def release(
        self,
        naive_bayes: SavedModel[NaiveBayes],
        sequence_classifier: SavedModel[SequenceClassifier],
        test: DataFrame,
        topics: SavedModel[TopicModel] | None = None,
        smoke_test_texts: tuple[str, ...] = (),
    ) -> str:
        """Evaluate both classifiers on the same reviews, publish a release with the champion, and return its path.

        If `topics` is omitted, the previous release's topic model, if any, is reused. If `smoke_test_texts`
        are given, the release is published only after it has been loaded and has scored them.
        """
        metrics = run_concurrently(
            self.spark,
            lambda: evaluate(naive_bayes.model, test),
            lambda: evaluate(sequence_classifier.model, test),
        )
        versions = {
            "naive_bayes": naive_bayes.version,
            "rival": sequence_classifier.version,
            "topics": topics and topics.version,
        }
        if not topics and self.releases.newest():
            versions["topics"] = files.read_json(
                self.spark, f"{self.releases.latest()}/models.json"
            )["topics"]
        comparison = {
            model_metrics["model"]: model_metrics for model_metrics in metrics
        }
        with self.releases.publish() as path:
            for model_metrics in metrics:
                metric_files.write_metric_file(self.spark, path, model_metrics)
            files.write_json(self.spark, f"{path}/comparison.json", comparison)
            files.write_json(
                self.spark, f"{path}/champion.json", build_champion_record(*metrics)
            )
            files.write_json(self.spark, f"{path}/models.json", versions)
            if smoke_test_texts:
                for record in (
                    self._load(path).score_texts(self.spark, smoke_test_texts).collect()
                ):
                    log.info(
                        "trial: %r is %s, %s",
                        record.text,
                        record.sentimiento,
                        record.tema_nombre,
                    )
        return path

    def release_topics(self, topics: SavedModel[TopicModel]) -> None:
        """Republish the latest release with a different topic model. This is a no-op if no release exists."""
        if previous_release := self.releases.newest():
            with self.releases.publish() as path:
                for source_path in files.find(self.spark, previous_release, "*.json"):
                    filename, document = source_path.rpartition("/")[
                        2
                    ], files.read_json(self.spark, source_path)
                    overrides = (
                        {"topics": topics.version} if filename == "models.json" else {}
                    )
                    files.write_json(
                        self.spark, f"{path}/{filename}", document | overrides
                    )

    def released_topics(self, release: str | None = None) -> SavedModel[TopicModel]:
        """Load the topic model of a release, defaulting to the latest release."""
        release = release or self.releases.latest()
        if not (
            version := files.read_json(self.spark, f"{release}/models.json")["topics"]
        ):
            raise MissingArtifact(
                f"{release} has no topic model; run train_topic_model, then release_saved_models"
            )
        return SavedModel(
            TopicModel.load(self.spark, f"{self.folder}/{version}"), version
        )

    def scorer(self, with_topics: bool = True, tables: Tables | None = None) -> Scorer:
        """Load the latest release, with topic names from `named_topics`. Raise `MissingArtifact` if it is incomplete."""
        return self._load(self.releases.latest(), with_topics, tables)

    def _load(
        self, release: str, with_topics: bool = True, tables: Tables | None = None
    ) -> Scorer:
        spark = self.spark
        versions = files.read_json(self.spark, f"{release}/models.json")
        naive_bayes, sequence_classifier, topics = run_concurrently(
            spark,
            lambda: NaiveBayes.load(spark, f"{self.folder}/{versions['naive_bayes']}"),
            lambda: SequenceClassifier.load(
                spark, f"{self.folder}/{versions['rival']}"
            ),
            lambda: (
                self.named_topics(self.released_topics(release), tables)
                if with_topics
                else None
            ),
        )
        return Scorer(
            naive_bayes,
            sequence_classifier,
            files.read_json(spark, f"{release}/champion.json")["champion"],
            topics,
        )
