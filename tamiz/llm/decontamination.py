"""Detect benchmark passages in training documents using winnowing.

For every window of `span` words, both sides keep the minimum `gram`-word hash as a fingerprint. Identical
windows select the same fingerprint, so joining on it misses no shared window. Each fingerprint carries its
surrounding words, and every candidate is verified against them, so hash collisions cause no false matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import (
    ROW_KEY_TYPE,
    map_slices,
    row_key,
    text_or_empty,
    select_texts,
)
from tamiz.llm.checkpoints import checkpoint_reliably
from tamiz.llm.kernels.arrays import to_list_array, sizes_to_offsets, ragged_indices
from tamiz.llm.kernels.words import (
    ALPHANUMERIC_TRANSLATION,
    Words,
    hash_word_ngrams,
    winnow,
)
from tamiz.operators.skew import count_and_find_hot_keys, salted_join

CONTAMINATION_THRESHOLD_PERCENT = 5

_FINGERPRINTS_TYPE = "ARRAY<STRUCT<fingerprint: BIGINT, span: INT, place: INT, before: ARRAY<BINARY>, after: ARRAY<BINARY>>>"
_BLOOM_BITS_PER_FINGERPRINT = 1024
_MAX_BLOOM_WORDS = 2**22


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing that finds every match of `span` words. A smaller `gram` gives fewer, less selective fingerprints."""

    span: int = 13
    gram: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.span:
            raise ValueError("gram must be between 1 and span")

    def fingerprints(
        self, words: Words, hashes: np.ndarray, span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and values of fingerprints guaranteed to detect matches of `span` words.

        A `span` below the configured one is the length of a short benchmark item, which is hashed whole.
        """
        ngram_size = self.gram if span == self.span else span
        ngram_hashes = hash_word_ngrams(hashes, ngram_size)
        starts = winnow(words.window_minima(ngram_hashes, ngram_size, span))
        return starts, ngram_hashes[starts].view(np.int64) ^ span

    def marks(
        self, words: Words, fingerprints: list[tuple[np.ndarray, np.ndarray, int]]
    ) -> pa.ListArray:
        """Return each text's fingerprints with the context words needed to extend a match, nearest first."""
        starts, values = (
            np.concatenate([part[column] for part in fingerprints]) for column in (0, 1)
        )
        spans = np.repeat(
            [span for _, _, span in fingerprints],
            [len(span_starts) for span_starts, _, _ in fingerprints],
        )
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        values = values[order]
        spans = spans[order]
        positions = words.place_of(starts)
        tokens = words.spellings()

        def gather_context(
            first_indices: np.ndarray, sizes: np.ndarray, step: int
        ) -> pa.ListArray:
            fingerprint_index, distance = ragged_indices(sizes)
            return to_list_array(
                tokens.take(first_indices[fingerprint_index] + step * distance),
                sizes_to_offsets(sizes),
            )

        before = gather_context(
            starts - 1,
            np.minimum(positions, (spans == self.span) * (self.span - self.gram)),
            -1,
        )
        after = gather_context(
            starts,
            np.minimum(words.counts[words.text_of(starts)] - positions, spans),
            1,
        )
        fields = {
            "fingerprint": values,
            "span": spans,
            "place": positions,
            "before": before,
            "after": after,
        }
        return to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(starts, words.bounds),
        )


def _fingerprint_benchmark(
    benchmark: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"], ALPHANUMERIC_TRANSLATION)
        fingerprints = []
        hashes = words.hashes()
        spans = np.clip(words.counts, 1, winnowing.span)
        for span in np.unique(spans).tolist():
            starts, values = winnowing.fingerprints(words, hashes, span)
            matches_span = spans[words.text_of(starts)] == span
            fingerprints.append((starts[matches_span], values[matches_span], span))
        return [batch["item_id"], winnowing.marks(words, fingerprints)]

    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    fingerprinted_items = map_slices(
        items, fingerprint_batch, f"item_id STRING, marks {_FINGERPRINTS_TYPE}"
    )
    return (
        fingerprinted_items.select("item_id", F.inline("marks"))
        .drop("place")
        .distinct()
    )


def _build_bloom_filter(
    item_fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    """Build a single-hash Bloom filter of at most 32 MB. Saturation only lets more false positives through."""
    n_words = min(
        n_fingerprints * _BLOOM_BITS_PER_FINGERPRINT // 64 + 1, _MAX_BLOOM_WORDS
    )
    bits = item_fingerprints.select(
        F.pmod("fingerprint", F.lit(64 * n_words)).alias("bit")
    )
    nonzero_words = (
        bits.groupBy(F.expr("bit DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter


def _fingerprint_documents(
    docs: DataFrame, item_fingerprints: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    """Return each row's `row_key`, `n_words` and the fingerprints that pass the benchmark's Bloom filter."""
    n_fingerprints, item_spans = item_fingerprints.agg(
        F.count("*"), F.collect_set("span")
    ).first()
    spans = {winnowing.span, *item_spans}
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, n_fingerprints)
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"], ALPHANUMERIC_TRANSLATION)
        fingerprints = []
        hashes = words.hashes()
        for span in spans:
            starts, values = winnowing.fingerprints(words, hashes, span)
            bits = values % (64 * len(bloom_filter.value))
            is_candidate = (bloom_filter.value[bits >> 6] >> (bits & 63) & 1).astype(
                bool
            )
            fingerprints.append((starts[is_candidate], values[is_candidate], span))
        return [batch["row_key"], words.counts, winnowing.marks(words, fingerprints)]

    return map_slices(
        select_texts(docs, row_key()),
        fingerprint_batch,
        f"row_key {ROW_KEY_TYPE}, n_words BIGINT, marks {_FINGERPRINTS_TYPE}",
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _extend_matches(
    fingerprinted_docs: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Return `row_key`, `item_id` and the word range [`start`, `end`) of each verified match. Matches may overlap."""
    doc_fingerprints = fingerprinted_docs.select("row_key", F.inline("marks"))
    hot_keys = count_and_find_hot_keys(doc_fingerprints, "fingerprint")
    prefixed_items = item_fingerprints.withColumnsRenamed(
        {name: f"item_{name}" for name in ("span", "before", "after")}
    )
    matches = salted_join(
        doc_fingerprints, prefixed_items, "fingerprint", hot_keys
    ).select(
        "row_key",
        "item_id",
        "item_span",
        (F.col("place") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (F.col("place") + _common_prefix_length("after", "item_after")).alias("end"),
    )
    return matches.filter(F.col("end") - F.col("start") >= F.col("item_span"))


def _merged(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into `passages` and collect its `item_ids`."""
    preceding_window = "OVER (PARTITION BY row_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_start_flags = matches.withColumn(
        "opens", F.expr(f"start > coalesce(max(end) {preceding_window}, -1)")
    )
    passage_no = F.expr(
        "count_if(opens) OVER (PARTITION BY row_key ORDER BY start, end)"
    )
    passages = (
        with_start_flags.withColumn("passage_no", passage_no)
        .groupBy("row_key", "passage_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return passages.groupBy("row_key").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Report the overlap between each row of `docs` and the items (`item_id`, `text`) of `benchmark`.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. A word
    matches if it is part of `span` consecutive words shared with an item, or of an entire shorter item.
    The output has `doc_id`, `row_key`, `n_words`, `n_hit`, the matched `passages` (zero-based word offsets,
    end exclusive), `item_ids` as sorted strings, and `contaminated`, which is true when there is a match
    and at least `threshold_percent` percent of the words are matched.

    Null or empty text on either side matches nothing. An item with a null id matches but is not listed.
    Duplicate documents each get an output row, while duplicate items count once. Very long texts on either
    side are processed whole, using a few tens of bytes of memory per input byte.
    """
    item_fingerprints = checkpoint_reliably(
        _fingerprint_benchmark(benchmark, winnowing)
    )
    fingerprinted_docs = checkpoint_reliably(
        _fingerprint_documents(docs, item_fingerprints, winnowing)
    )
    matches = _merged(
        _extend_matches(
            fingerprinted_docs.filter(F.size("marks") > 0).dropDuplicates(["row_key"]),
            item_fingerprints,
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        fingerprinted_docs.drop("marks")
        .join(matches, "row_key", "left")
        .select(
            "row_key.doc_id",
            "row_key",
            "n_words",
            n_hit.alias("n_hit"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("passages", "item_ids")
            ),
            ((n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )
