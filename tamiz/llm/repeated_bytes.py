"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would not fit in memory, so Spark partitions the byte windows such that
identical windows always end up in the same small suffix array:

1. Each window's anchor is its minimizer, the smallest hash among its shorter n-grams. Identical windows have the
   same anchor, so a window whose anchor occurs only once is unique and is filtered out.
2. For each remaining anchor, one of the chunks containing it is chosen as its leader. Adjacent windows with
   the same leader are merged into an excerpt, and identical excerpts are deduplicated and counted.
3. Excerpts are partitioned by leader, with one suffix array per partition, in which duplicate windows are adjacent.

If a leader's group is too large for one suffix array, its excerpts repeat these steps with a longer n-gram. At
the last level the n-gram is the whole window, so the leader contains every window in its group. The group is
then salted across as many suffix arrays as it needs, and the leader is replicated to each.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import digest
from tamiz.llm.batches import map_slices, row_key, select_texts
from tamiz.llm.checkpoints import checkpoint_reliably, broadcast_or_salted_join
from tamiz.llm.kernels.arrays import to_list_array, from_binary_array, find_run_starts
from tamiz.llm.kernels.suffixes import repeated_windows
from tamiz.llm.kernels.words import WordIndex, hash_byte_ngrams
from tamiz.operators.broadcasts import broadcast_if_small
from tamiz.operators.skew import hot_keys, salted_join

_SLICE_BYTES = 2**17
_ANCHORS_TYPE = "ARRAY<STRUCT<anchor: BIGINT, n: BIGINT, start: INT, end: INT>>"


@dataclass(frozen=True)
class WindowSettings:
    """Settings for finding duplicate substrings of at least `length` bytes.

    Texts are split into chunks of `per_piece` windows, and each suffix array covers about `array_bytes` bytes.
    These two sizes bound the work per task and do not affect the result.
    """

    length: int = 400
    per_piece: int = 2**16
    array_bytes: int = 2**20

    def __post_init__(self) -> None:
        if min(self.length, self.per_piece, self.array_bytes) < 1:
            raise ValueError("length and sizes must be positive")

    def grams(self) -> list[int]:
        """Return the n-gram size for each level. Longer n-grams filter out more unique windows but produce more anchors."""
        return sorted(
            {self.length // 3 + 1, self.length - self.length // 16, self.length}
        )


def _as_bytes(docs: DataFrame) -> DataFrame:
    return select_texts(docs, row_key()).select(
        "row_key", F.col("text").cast("binary").alias("data")
    )


def _split_into_chunks(docs: DataFrame, settings: WindowSettings) -> DataFrame:
    """Split texts into overlapping chunks so that each window belongs to exactly one chunk."""
    texts = _as_bytes(docs).filter(F.length("data") >= settings.length)
    offsets = F.sequence(
        F.lit(0), F.length("data") - settings.length, F.lit(settings.per_piece)
    )
    return texts.withColumn("offset", F.explode(offsets)).select(
        F.struct("row_key.doc_id", "row_key.text_hash", "offset").alias("piece"),
        F.substring(
            "data", F.col("offset") + 1, settings.per_piece + settings.length - 1
        ).alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )


def _anchors(chunks: DataFrame, window_length: int, gram: int) -> DataFrame:
    """Return each range of windows in a `piece` that share an `anchor`, with the anchor's occurrence count `n`."""

    def compute_anchors(batch: pa.RecordBatch) -> list:
        data, offsets = from_binary_array(batch["data"])
        index = WordIndex(offsets)
        hashes = hash_byte_ngrams(data, gram)
        minimizers = index.window_minima(hashes, gram, window_length)
        run_starts = np.union1d(find_run_starts(minimizers), offsets[:-1])
        ends = np.append(run_starts[1:], len(data))
        is_window = minimizers[run_starts] >= 0
        starts = run_starts[is_window]
        ends = ends[is_window]
        anchors = hashes[minimizers[starts]].view(np.int64)
        row_indices = index.text_of(starts)
        group_starts = find_run_starts(anchors, row_indices)
        counts = np.diff(group_starts, append=len(starts))
        row_indices = row_indices[group_starts]
        ranges = {
            "start": starts[group_starts] - offsets[row_indices],
            "end": ends[group_starts + counts - 1] - offsets[row_indices],
        }
        anchor_batch = pa.record_batch(
            {
                "anchor": anchors[group_starts],
                "n": counts * batch["copies"].to_numpy()[row_indices],
            }
            | ranges
        )
        return [
            batch["piece"],
            to_list_array(
                anchor_batch.to_struct_array(),
                row_indices.searchsorted(np.arange(len(offsets))),
            ),
        ]

    schema = f"piece {dict(chunks.dtypes)['piece']}, anchors {_ANCHORS_TYPE}"
    return checkpoint_reliably(
        map_slices(chunks, compute_anchors, schema, "data", _SLICE_BYTES)
    ).select("piece", F.inline("anchors"))


def _group_anchor_ranges(anchors: DataFrame) -> DataFrame:
    """Return the maximal window ranges in each `piece` whose anchors are all duplicated and share a `leader`."""
    leaders = anchors.groupBy("anchor").agg(
        F.sum("n").alias("total"), F.min(F.xxhash64("piece")).alias("leader")
    )
    leaders = checkpoint_reliably(leaders.filter("total > 1"))
    with_leaders = salted_join(
        anchors.drop("n"),
        leaders,
        "anchor",
        hot_keys(leaders, "anchor", F.col("total")),
    )
    sorted_ranges = with_leaders.groupBy("piece").agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "leader"))).alias("all")
    )
    starts_expr = "filter(all, (it, i) -> NOT (get(all, i - 1).end <=> it.start AND get(all, i - 1).leader <=> it.leader))"
    ends_expr = "filter(all, (it, i) -> NOT (get(all, i + 1).start <=> it.end AND get(all, i + 1).leader <=> it.leader))"
    merged_expr = f"zip_with({starts_expr}, {ends_expr}, (a, z) -> named_struct('start', a.start, 'end', z.end, 'leader', a.leader))"
    return checkpoint_reliably(
        sorted_ranges.selectExpr("piece", f"{merged_expr} AS ranges")
    )


def _extract_excerpts(chunks: DataFrame, window_length: int, gram: int) -> DataFrame:
    ranges = broadcast_if_small(
        _group_anchor_ranges(_anchors(chunks, window_length, gram))
    )
    chunk_ranges = chunks.join(ranges, "piece").select(
        "piece", "copies", "data", F.inline("ranges")
    )
    excerpt_data = F.substring(
        "data", F.col("start") + 1, F.col("end") - F.col("start") + window_length - 1
    )
    return checkpoint_reliably(
        chunk_ranges.withColumn("data", excerpt_data).withColumn(
            "excerpt", digest("data")
        )
    )


def _searched(excerpts: DataFrame, window_length: int, n_arrays: int) -> DataFrame:
    """Partition excerpts into suffix arrays and return the ranges of duplicate windows in each `excerpt`."""

    def search_partition(partition: pa.Table) -> pa.Table:
        data, offsets = from_binary_array(partition["data"].combine_chunks())
        is_repeated = repeated_windows(
            data, offsets, partition["copies"].to_numpy(), window_length
        )
        starts = np.union1d(find_run_starts(is_repeated), offsets[:-1])
        starts, ends = (
            starts[is_repeated[starts]],
            np.append(starts[1:], len(data))[is_repeated[starts]],
        )
        row_indices = WordIndex(offsets).text_of(starts)
        ranges = [
            (positions - offsets[row_indices]).astype(np.int32)
            for positions in (starts, ends)
        ]
        return pa.table(
            [partition["excerpt"].take(row_indices), *ranges],
            ["excerpt", "start", "end"],
        )

    n_salts = F.coalesce("n_arrays", F.lit(1))
    excerpt_salt = F.pmod(F.xxhash64("excerpt"), n_salts)
    salts = F.when(F.col("leads"), F.sequence(F.lit(0), n_salts - 1)).otherwise(
        F.array(excerpt_salt)
    )
    partition_key = (
        (F.pmod(F.xxhash64("leader"), n_arrays) + F.col("salt")) % n_arrays
    ).alias("array_no")
    salted = excerpts.withColumn("salt", F.explode(salts)).select(
        partition_key, "excerpt", "data", "copies"
    )
    return salted.groupBy("array_no").applyInArrow(
        search_partition, "excerpt BINARY, start INT, end INT"
    )


def _find_repeated_windows(
    chunks: DataFrame, settings: WindowSettings, gram_sizes: list[int]
) -> DataFrame:
    """Return the `start` to `end` ranges of windows that occur more than once in `chunks` (`piece`, `data`, `copies`)."""
    gram, *remaining_sizes = gram_sizes
    excerpts = _extract_excerpts(chunks, settings.length, gram)
    deduplicated = excerpts.groupBy("excerpt", "leader").agg(
        F.first("data").alias("data"),
        F.sum("copies").alias("copies"),
        F.bool_or(F.xxhash64("piece") == F.col("leader")).alias("leads"),
    )
    deduplicated = checkpoint_reliably(deduplicated)
    arrays_needed = F.ceil(F.sum(F.length("data")) / settings.array_bytes).alias(
        "n_arrays"
    )
    oversized_groups = checkpoint_reliably(
        deduplicated.groupBy("leader")
        .agg(arrays_needed, F.count("*").alias("n"))
        .filter("n_arrays > 1")
    )
    with_sizes = broadcast_or_salted_join(
        deduplicated,
        oversized_groups,
        "leader",
        lambda: hot_keys(oversized_groups, "leader", F.col("n")),
        "left",
    )
    n_arrays = deduplicated.agg(arrays_needed).first()[0] or 1
    if remaining_sizes and not oversized_groups.isEmpty():
        next_level_chunks = with_sizes.filter("n_arrays > 1").selectExpr(
            "excerpt AS piece", "data", "copies"
        )
        repeats = _searched(
            with_sizes.filter("n_arrays IS NULL"), settings.length, n_arrays
        )
        repeats = repeats.union(
            _find_repeated_windows(next_level_chunks, settings, remaining_sizes)
        )
    else:
        repeats = _searched(with_sizes, settings.length, n_arrays)
    excerpt_offsets = excerpts.selectExpr("excerpt", "piece", "start AS offset")
    with_offsets = salted_join(
        excerpt_offsets,
        checkpoint_reliably(repeats),
        "excerpt",
        hot_keys(deduplicated, "excerpt", F.col("copies")),
    )
    return with_offsets.selectExpr(
        "piece", "offset + start AS start", "offset + end AS end"
    )


def _merged(ranges: list[list[int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _remove_byte_ranges(batch: pa.RecordBatch) -> Iterator[tuple]:
    for data, ranges in zip(batch["data"].to_pylist(), batch["ranges"].to_pylist()):
        spans = _merged(ranges or [])
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        yield len(data), spans, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


def remove_repeated_bytes(
    docs: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Remove duplicate substrings, returning `doc_id`, `n_bytes`, `spans`, `kept` and `text` for each row of `docs`.

    A UTF-8 byte is removed if it is part of a window of `settings.length` bytes that also occurs at another position,
    in the same document or a different one, overlapping or not. Every occurrence is removed, including the first, so
    no tie-breaking is needed. `spans` lists the maximal runs of removed bytes as `start` to `end` (0-based, end
    exclusive). `kept` holds the remaining bytes and `text` their decoding, with U+FFFD where a span splits a character.

    Every row counts as a document, even with a null id, so duplicate rows match each other and lose their text. Null
    text is treated as empty, and empty input returns no rows. Very long texts are searched in chunks and loaded in
    full only to remove the spans.
    """
    repeats = _find_repeated_windows(
        _split_into_chunks(docs, settings), settings, settings.grams()
    )
    doc_key = F.struct("piece.doc_id", "piece.text_hash").alias("row_key")
    byte_range = F.array(
        F.col("piece.offset") + F.col("start"),
        F.col("piece.offset") + F.col("end") + settings.length - 1,
    )
    ranges = broadcast_if_small(
        checkpoint_reliably(
            repeats.groupBy(doc_key).agg(F.collect_set(byte_range).alias("ranges"))
        )
    )
    docs_with_ranges = (
        _as_bytes(docs)
        .join(ranges, "row_key", "left")
        .select("row_key.doc_id", "data", "ranges")
    )
    schema = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
    deduplicated = map_slices(
        docs_with_ranges,
        lambda batch: [batch["doc_id"], *zip(*_remove_byte_ranges(batch))],
        schema,
        "data",
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
