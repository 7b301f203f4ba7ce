"""Baseline unigram language model with add-one smoothing, over a vocabulary of any size.

A bounded number of frequent words is broadcast and looked up map-side. Only the remaining rare words
are joined to the full table, so hot keys are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import ROW_KEY_TYPE, map_slices, row_key, select_texts
from tamiz.llm.checkpoints import checkpoint_reliably
from tamiz.llm.kernels.arrays import to_list_array, row_sums
from tamiz.llm.kernels.words import WHITESPACE_TRANSLATION, Words
from tamiz.operators.skew import hot_keys, salted_join

MAX_FREQUENT_WORDS = 500_000

_MAX_FREQUENT_WORD_BYTES = 32
_SLICE_BYTES = 8 * 2**20
# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_OF_TEXT = b""


def count_words(docs: DataFrame) -> DataFrame:
    """Return the count `n` of each lower-cased UTF-8 `word`, with the empty word as the end-of-text token."""

    def count_batch(batch: pa.RecordBatch) -> list:
        counts = (
            Words.of(batch["text"], WHITESPACE_TRANSLATION).spellings().value_counts()
        )
        words = pa.concat_arrays([counts.field("values"), pa.array([_END_OF_TEXT])])
        return [words, np.append(counts.field("counts"), len(batch))]

    partial_counts = map_slices(
        select_texts(docs).select("text"),
        count_batch,
        "word BINARY, n BIGINT",
        size=_SLICE_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _lookup_frequent_words(docs: DataFrame, frequent: pa.Table) -> DataFrame:
    """Return each row's word count, the number and summed log counts of its `frequent` words, and its `rare` words."""
    log_counts = np.append(np.log10(frequent["n"].to_numpy() + 1), 0)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (frequent["word"].combine_chunks(), log_counts)
    )

    def lookup_batch(batch: pa.RecordBatch) -> list:
        words, (vocab, vocab_log_counts) = (
            Words.of(batch["text"], WHITESPACE_TRANSLATION),
            broadcast_lookup.value,
        )
        tokens = words.spellings()
        indices = pc.index_in(tokens, vocab).fill_null(-1).to_numpy()
        rare = np.flatnonzero(indices < 0)
        sums = row_sums(indices >= 0, words.bounds), row_sums(
            vocab_log_counts[indices], words.bounds
        )
        return [
            batch["row_key"],
            words.counts,
            *sums,
            to_list_array(tokens.take(rare), rare.searchsorted(words.bounds)),
        ]

    schema = f"row_key {ROW_KEY_TYPE}, n_words BIGINT, n_frequent BIGINT, frequent_logs DOUBLE, rare ARRAY<BINARY>"
    return map_slices(
        select_texts(docs, row_key()), lookup_batch, schema, size=_SLICE_BYTES
    )


@dataclass(frozen=True)
class Frequencies:
    """Checkpointed `counts` from `count_words`, with totals per log2 count bucket (`octaves`) in descending order."""

    counts: DataFrame
    octaves: pa.Table

    @classmethod
    def of(cls, docs: DataFrame) -> "Frequencies":
        """Compute word frequencies over all of `docs`."""
        counts = checkpoint_reliably(count_words(docs))
        histogram = counts.groupBy(F.floor(F.log2("n")).alias("octave")).agg(
            F.count("*").alias("n_distinct"),
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(F.col("word") == _END_OF_TEXT, F.col("n")).otherwise(0)).alias(
                "n_ends"
            ),
        )
        return cls(counts, histogram.toArrow().sort_by([("octave", "descending")]))

    def is_frequent(self, max_words: int) -> Column:
        """Return a predicate matching at most `max_words` of the most frequent words in `counts`, excluding long ones."""
        top_buckets = (
            self.octaves["octave"]
            .filter(np.cumsum(self.octaves["n_distinct"]) <= max_words)
            .to_pylist()
        )
        return F.floor(F.log2("n")).isin(top_buckets) & (
            F.length("word") <= _MAX_FREQUENT_WORD_BYTES
        )


def fit_and_score(
    docs: DataFrame, is_training: Column, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Fit word frequencies on the rows where `is_training` is true, then `score` all rows."""
    return score(docs, Frequencies.of(docs.filter(is_training)), max_frequent_words)


def score(
    docs: DataFrame,
    frequencies: Frequencies,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_tokens`, `n_known`, `train_tokens`, `score` and `log_counts` per row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end-of-text token appended.
    `score` sums log10((c + 1) / (N + V + 1)), where c is the token's training count, N the total number of training
    tokens and V the vocabulary size; `log_counts` sums log10(c + 1) over the words only. A null or empty text has only
    the end-of-text token. Duplicate rows are all counted. `max_frequent_words` never changes the result.
    """
    counts = frequencies.counts
    is_frequent = frequencies.is_frequent(max_frequent_words)
    n_distinct, n_tokens, n_ends = (
        int(column.to_numpy().sum()) for column in frequencies.octaves.columns[1:]
    )

    doc_stats = _lookup_frequent_words(docs, counts.filter(is_frequent).toArrow())
    doc_stats = checkpoint_reliably(
        doc_stats.withColumn("row_id", F.monotonically_increasing_id())
    )
    rare_words = doc_stats.select("row_id", F.explode("rare").alias("word"))
    rare_counts = counts.filter(~is_frequent)
    rare = salted_join(
        rare_words, rare_counts, "word", hot_keys(rare_counts, "word", F.col("n"))
    )
    rare = rare.groupBy("row_id").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")
    )

    log_counts = F.col("frequent_logs") + F.zeroifnull("rare_logs")
    log_denominator = (F.col("n_words") + 1) * math.log10(n_tokens + n_distinct + 1)
    return (
        doc_stats.drop("rare")
        .join(rare, "row_id", "left")
        .select(
            "row_key.doc_id",
            "row_key",
            (F.col("n_words") + 1).alias("n_tokens"),
            (F.col("n_frequent") + F.zeroifnull("n_rare") + int(n_ends > 0)).alias(
                "n_known"
            ),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (log_counts + math.log10(n_ends + 1) - log_denominator).alias("score"),
            log_counts.alias("log_counts"),
        )
    )
