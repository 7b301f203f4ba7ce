"""Score texts with both classifiers and the topic model."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.cluster import materialize, create_small_dataframe
from tamiz.errors import InvalidInput
from tamiz.functions.classes import argmax
from tamiz.functions.text import clean, has_content
from tamiz.models.naive_bayes import NaiveBayes
from tamiz.models.sequence_classifier import SequenceClassifier
from tamiz.models.topics import TopicModel
from tamiz.operators import decisions


def classify_with_both(
    naive_bayes: NaiveBayes,
    sequence_classifier: SequenceClassifier,
    reviews: DataFrame,
    key: str = "review_id",
    text: str = "text_raw",
) -> DataFrame:
    """Add each model's probabilities and predicted class, such as `p_nb`, `nb_id`, `p_gru` and `gru_id`.

    `key` must be unique and non-null. Both sides of the join grow with the data, so neither is broadcast.
    The join runs before any Python UDF, after which Spark would lose track of the partitioning.
    """
    short_name = decisions.short_name(sequence_classifier.name)
    return (
        reviews.join(
            naive_bayes.classify(reviews.select(key, text), text, "p_nb").hint("merge"),
            key,
        )
        .withColumn(f"p_{short_name}", sequence_classifier.probabilities(text))
        .withColumns(
            {f"{model}_id": argmax(f"p_{model}") for model in ("nb", short_name)}
        )
    )


def _column_index(columns: Sequence[str], column_name: str) -> int:
    """Return the index of a column. Matching is case-insensitive, as in Spark."""
    matches = [
        i for i, name in enumerate(columns) if name.lower() == column_name.lower()
    ]
    if len(matches) != 1:
        raise InvalidInput(
            f"the table should have one column {column_name}, but has the columns {', '.join(columns)}"
        )
    return matches[0]


@dataclass(frozen=True)
class Scorer:
    """Scores any number of tables with fitted models and their selected champion, without refitting.

    Input columns are aliased by position during scoring, so they may have any name. Only names that collide
    with the decision record are rejected, before any work is done. Set a `prefix` for the record to avoid this.
    """

    naive_bayes: NaiveBayes
    rival: SequenceClassifier
    champion: str
    topics: TopicModel | None = None

    def _record(self) -> dict[str, Column]:
        fields = decisions.build_decision_columns(self.champion, self.rival.name)
        if self.topics:
            fields |= {name: F.col(name) for name in ("tema_id", "tema_nombre")}
        fields |= decisions.flags(self.champion, self.rival.name)
        return {"error": F.col("error")} | {
            name: F.when(F.isnull("error"), value) for name, value in fields.items()
        }

    def _result_names(
        self, passthrough_columns: Sequence[str], prefix: str
    ) -> list[str]:
        record_columns = [prefix + name for name in self._record()]
        if collisions := [
            name
            for name in passthrough_columns
            if name.lower() in map(str.lower, record_columns)
        ]:
            raise InvalidInput(
                f"both the table and the decision record have {', '.join(collisions)}; choose a prefix"
            )
        return [*passthrough_columns, *record_columns]

    def score(
        self,
        reviews: DataFrame,
        key: str,
        text: str = "text",
        clean_first: bool = False,
        prefix: str = "",
    ) -> DataFrame:
        """Replace each row's text with its decision record. `key` must be unique and non-null.

        Null or blank text produces a record with only `error` set. Text is scored as is unless
        `clean_first` is set, which applies the same markup cleaning as in training.
        """
        aliases = [f"own_{i}" for i in range(len(reviews.columns))]
        (
            aliases[_column_index(reviews.columns, key)],
            aliases[_column_index(reviews.columns, text)],
        ) = ("submission_id", "text")
        passthrough_columns = {
            alias: name
            for alias, name in zip(aliases, reviews.columns)
            if alias != "text"
        }
        output_columns = self._result_names(list(passthrough_columns.values()), prefix)
        reviews = reviews.toDF(*aliases).withColumn(
            "error", F.when(~has_content("text"), decisions.EMPTY_TEXT_MESSAGE)
        )
        if clean_first:
            reviews = reviews.withColumn("text", clean("text"))
        scored = classify_with_both(
            self.naive_bayes, self.rival, reviews, "submission_id", "text"
        )
        if self.topics:
            scored = self.topics.assign(scored, "text")
        return scored.select(*passthrough_columns, *self._record().values()).toDF(
            *output_columns
        )

    def annotate(
        self,
        df: DataFrame,
        text: str = "text",
        clean_first: bool = False,
        prefix: str = "",
    ) -> DataFrame:
        """Append the decision record to each row, keeping all input columns. No key is required."""
        aliases = [f"own_{i}" for i in range(len(df.columns))]
        output_columns = self._result_names(df.columns, prefix)
        text_alias = aliases[_column_index(df.columns, text)]
        # Materialize the surrogate keys, because a recomputed partition could assign different IDs.
        keyed = materialize(
            df.toDF(*aliases).withColumn("row_key", F.monotonically_increasing_id())
        )
        n_partitions = max(
            keyed.rdd.getNumPartitions(),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        texts = keyed.select("row_key", text_alias).repartition(n_partitions, "row_key")
        records = self.score(texts, "row_key", text_alias, clean_first)
        return keyed.join(records, "row_key").drop("row_key").toDF(*output_columns)

    def score_texts(
        self, spark: SparkSession, texts: Iterable[str | None]
    ) -> DataFrame:
        """Return decision records for a few in-memory texts, each with its `position` and `text`."""
        texts_df = create_small_dataframe(
            spark, enumerate(texts), "position BIGINT, text STRING"
        )
        return self.score(
            texts_df.withColumn("scored_text", F.col("text")), "position", "scored_text"
        )
