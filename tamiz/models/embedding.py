"""Pretrained embeddings for a word index. Only the vector file's lines for indexed words are parsed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.metrics import safe_divide
from tamiz.kernels.batches import (
    matrix_to_list_array,
    list_array_to_matrix,
    pad_sequences,
)
from tamiz.kernels.descent import Weights
from tamiz.kernels.pooled import mean_pool_embeddings
from tamiz.models.word_index import UNKNOWN_WORD, WordIndex
from tamiz.settings import WORD_VECTOR_SIZE
from tamiz.sources import word_vectors


def lookup_vectors(
    index: WordIndex, lines: DataFrame, size: int = WORD_VECTOR_SIZE
) -> DataFrame:
    """Return `idx`, `word` and `vector` for each indexed word present in the vector file."""
    words = F.broadcast(index.table(lines.sparkSession))
    matched_lines = lines.join(
        words, word_vectors.extract_leading_word() == F.col("word"), "left_semi"
    )
    vectors = word_vectors.get_latest_vectors(
        word_vectors.parse_vector_lines(matched_lines, size)
    )
    return vectors.join(words, "word").select("idx", "word", "vector")


def build_embedding_table(
    index: WordIndex, lines: DataFrame, size: int = WORD_VECTOR_SIZE
) -> DataFrame:
    """Return one row per id from 0 to the vocabulary limit, filling missing vectors with zeros."""
    spark = lines.sparkSession
    zeros = f"array_repeat(0F, {size})"
    return (
        spark.range(index.settings.max_vocab_size + 1)
        .selectExpr("int(id) AS idx")
        .join(F.broadcast(index.table(spark)), "idx", "left")
        .join(lookup_vectors(index, lines, size).drop("word"), "idx", "left")
        .selectExpr(
            "idx",
            "word",
            "vector IS NOT NULL AS found",
            f"coalesce(vector, {zeros}) AS vector",
        )
    )


def as_weights(vectors: pa.Table, index: WordIndex, size: int) -> Weights:
    """Convert (`idx`, `vector`) rows to the `embedding` matrix and `found` mask that classifiers expect."""
    ids = vectors["idx"].to_numpy()
    embedding = np.zeros((len(index.words) + 1, size), np.float32)
    embedding[ids] = list_array_to_matrix(vectors["vector"].combine_chunks(), size)
    return {"embedding": embedding, "found": np.isin(np.arange(len(embedding)), ids)}


def load_pretrained_weights(
    index: WordIndex, lines: DataFrame, size: int = WORD_VECTOR_SIZE
) -> Weights:
    """Collect the index's vectors from a file. The vocabulary limit bounds their size, to 24 MB by default."""
    return as_weights(lookup_vectors(index, lines, size).toArrow(), index, size)


def coverage_pct(weights: Weights) -> float:
    """Return the percentage of indexed words that have a vector."""
    return 100 * float(weights["found"][1:].mean())


def compute_coverage(
    index: WordIndex, counts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row with the share of indexed words that have a vector, and their share of the tokens in `counts`."""
    covered = lookup_vectors(index, lines).select("word", "idx")
    unknown_row = counts.sparkSession.sql(f"SELECT '{UNKNOWN_WORD}' AS word, 0L AS cnt")
    words = (
        counts.select("word", "cnt")
        .unionByName(unknown_row)
        .join(F.broadcast(covered), "word", "left")
    )
    return words.selectExpr(
        f"{len(index.words)}L AS vocabulary_words",
        "count(idx) AS found_words",
        f"100 * count(idx) / {len(index.words)} AS coverage_pct",
        f"{safe_divide('100 * sum(cnt) FILTER (WHERE idx IS NOT NULL)', 'sum(cnt)')} AS token_coverage_pct",
    )


def init_random_weights(
    index: WordIndex, size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random vectors for a classifier that learns its own embeddings."""
    embedding = rng.uniform(-0.05, 0.05, (len(index.words) + 1, size)).astype(
        np.float32
    )
    return {"embedding": embedding, "found": np.ones(len(embedding), bool)}


def mean_pool(tokens: Column, index: WordIndex, weights: Weights) -> Column:
    """Return a struct of `n_vectors`, the number of positions that have a vector, and `vector`, their mean."""
    max_length = index.settings.max_length

    @F.arrow_udf("struct<n_vectors: int, vector: array<double>>")
    def mean_vector(batch: pa.Array) -> pa.Array:
        counts, means = mean_pool_embeddings(weights, pad_sequences(batch, max_length))
        return pa.StructArray.from_arrays(
            [counts.astype(np.int32), matrix_to_list_array(means)],
            ["n_vectors", "vector"],
        )

    return mean_vector(index.encode(tokens))
