"""Classifiers that take a review as a sequence of word IDs: the GRU and the pooled challenger."""

from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.cluster import run_concurrently
from tamiz.errors import InvalidInput, MissingArtifact
from tamiz.functions.text import neural_tokens
from tamiz.kernels.batches import matrix_to_list_array, pad_sequences, deduplicate_rows
from tamiz.kernels.descent import Architecture, Weights
from tamiz.kernels.gru import Gru
from tamiz.kernels.pooled import PooledLogistic
from tamiz.models import embedding
from tamiz.models.word_index import WordIndex
from tamiz.settings import CHALLENGER, GRU, SequenceSettings
from tamiz.sources import files
from tamiz.sources.tensors import TENSOR_SCHEMA, collect_tensors, tensors_to_dataframe
from tamiz.sources.versions import read_table

_ARCHITECTURES = {GRU: Gru, CHALLENGER: PooledLogistic}
_WORDS_SCHEMA = "idx INT, word STRING, vector ARRAY<FLOAT>"


@dataclass(frozen=True)
class SequenceClassifier:
    """Model weights bundled with the word index, embeddings and sequence length they depend on."""

    architecture: Architecture
    index: WordIndex
    vectors: Weights
    tensors: Weights

    @property
    def name(self) -> str:
        """The model's name in metrics and decision records."""
        return next(
            name
            for name, architecture_cls in _ARCHITECTURES.items()
            if isinstance(self.architecture, architecture_cls)
        )

    @cached_property
    def _forward(self):
        architecture = self.architecture
        max_length = self.index.settings.max_length
        weights = self.vectors | {
            name: matrix.astype(float) for name, matrix in self.tensors.items()
        }

        @F.arrow_udf("array<double>")
        def class_probabilities(ids: pa.Array) -> pa.Array:
            # Stock phrases are very common, so deduplicate each batch and score each distinct sequence once.
            sequences, inverse_indices = deduplicate_rows(
                pad_sequences(ids, max_length)
            )
            return matrix_to_list_array(
                architecture.probabilities(weights, sequences)[inverse_indices]
            )

        # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each downstream filter.
        return class_probabilities.asNondeterministic()

    def probabilities(self, text: Column | str) -> Column:
        """Return the class probabilities for a text column, computed in double precision."""
        return self._forward(self.index.encode(neural_tokens(text)))

    def classify(
        self, reviews: DataFrame, text: str = "text_raw", output: str = "probabilities"
    ) -> DataFrame:
        """Replace the text column with an array of class probabilities, without a shuffle."""
        return reviews.withColumn(output, self.probabilities(text)).drop(text)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the tensors, vocabulary, embeddings and settings to a new folder."""
        ids = np.arange(1, len(self.index.words) + 1, dtype=np.int32)
        vectors = matrix_to_list_array(self.vectors["embedding"]).take(
            pa.array(ids, mask=~self.vectors["found"][ids])
        )
        words = pa.table({"idx": ids, "word": self.index.words, "vector": vectors})
        run_concurrently(
            spark,
            lambda: spark.createDataFrame(words, _WORDS_SCHEMA).write.parquet(
                f"{folder}/words"
            ),
            lambda: tensors_to_dataframe(spark, self.tensors).write.parquet(
                f"{folder}/network_weights"
            ),
        )
        settings = {
            "model": self.name,
            "architecture": asdict(self.architecture),
            "sequences": asdict(self.index.settings),
            "vector_size": self.vectors["embedding"].shape[1],
        }
        files.write_json(spark, f"{folder}/model.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SequenceClassifier":
        """Load a saved or exported classifier, raising an error if an artifact is missing or inconsistent."""
        settings = files.read_json(spark, f"{folder}/model.json")
        for artifact in ("words", "network_weights"):
            if not files.exists(spark, f"{folder}/{artifact}"):
                raise MissingArtifact(f"{folder}/{artifact} does not exist")
        try:
            architecture = _ARCHITECTURES[settings["model"]](**settings["architecture"])
            sequence_settings = SequenceSettings(**settings["sequences"])
            vector_size = settings["vector_size"]
        except (KeyError, TypeError) as exc:
            raise InvalidInput(f"{folder}/model.json is incomplete: {exc}") from exc
        words_df = read_table(spark, _WORDS_SCHEMA, f"{folder}/words").filter(
            f"idx <= {sequence_settings.max_vocab_size}"
        )
        tensors_df = read_table(spark, TENSOR_SCHEMA, f"{folder}/network_weights")
        words, tensors = run_concurrently(
            spark,
            lambda: _validate_words_table(
                words_df.toArrow().sort_by("idx"), vector_size
            ),
            lambda: collect_tensors(tensors_df, architecture.shapes(vector_size)),
        )
        index = WordIndex(words["word"].combine_chunks(), sequence_settings)
        return cls(
            architecture,
            index,
            embedding.as_weights(words.drop_null(), index, vector_size),
            tensors,
        )


def _validate_words_table(words: pa.Table, vector_size: int) -> pa.Table:
    if words["word"].null_count or words["idx"].to_pylist() != list(
        range(1, max(len(words), 1) + 1)
    ):
        raise InvalidInput("the word index should number its words from 1 without gaps")
    vectors = words["vector"].combine_chunks().drop_null()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (vectors.value_lengths().to_numpy() != vector_size).any() or not np.isfinite(
        values
    ).all():
        raise InvalidInput(f"each word vector should hold {vector_size} finite values")
    return words
