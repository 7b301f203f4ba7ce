"""Passage-level deduplication: remove exact and near-duplicate passages that appear in an earlier document.

A cheap first pass removes most duplicates. A sample of each document's k-mers is used as seeds. Every later
occurrence of a seed is anchored to its first occurrence, so a passage shared by a million documents produces a
million anchors rather than all pairs. The anchors between two documents are chained, and the words along each
chain are aligned. Exact minimum-length runs that this can miss are matched by their full hash in a second join.

Edits can break every sampled seed, so a second pass searches the remaining text using every k-mer as a
seed. Documents that share two seeds a passage length apart are assigned to candidate groups (`shared_stretches`),
then chained and aligned within each group (`crowd_alignment`).
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.batches import ROW_KEY_TYPE, map_slices, row_key, select_texts
from tamiz.llm.checkpoints import CheckpointFn, checkpoint_reliably, interim
from tamiz.llm.crowd_alignment import PASSAGES_TYPE, find_edited_passages
from tamiz.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
)
from tamiz.llm.kernels.chaining import MIN_EXACT_MATCH_WORDS, align, chain_anchors
from tamiz.llm.kernels.entries import FIRST_FLAG, VARIED, Entries
from tamiz.llm.kernels.stretches import CODE_DTYPE, SpanConfig
from tamiz.llm.kernels.words import (
    WHITESPACE_TRANSLATION,
    WordIndex,
    Words,
    hash_word_ngrams,
    winnow,
)
from tamiz.llm.shared_stretches import (
    unpack_block,
    assign_candidate_groups,
    pack_blocks,
)
from tamiz.llm.sieve import KeyFilter, map_blocks
from tamiz.operators.broadcasts import broadcast_if_small
from tamiz.operators.skew import count_and_find_hot_keys, hot_keys, salted_join

_SEEDS_TYPE = "ARRAY<STRUCT<seed: BIGINT, place: INT, end: INT>>"
_ORIGIN_DTYPE = np.dtype(
    [("has_id", "?"), ("doc_id", "<i8"), ("text_hash", "<i8"), ("place", "<i4")]
)


@dataclass(frozen=True)
class SeedSettings:
    """Settings for finding duplicate passages of at least `min_words` words.

    The first pass uses the smallest `gram`-word hash in each window of `span` words as a seed.
    The second pass splits each candidate group into blocks of about `block_size`.
    """

    min_words: int = 50
    gram: int = 6
    span: int = 30
    block_size: int = 128

    def __post_init__(self) -> None:
        if (
            not 1 <= self.gram <= self.span <= self.min_words
            or self.min_words < MIN_EXACT_MATCH_WORDS
        ):
            raise ValueError(
                f"gram, span and min_words must not decrease, and a passage needs {MIN_EXACT_MATCH_WORDS} words"
            )

    def choices(
        self, codes: np.ndarray, word_index: WordIndex
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all k-mer hashes and each span's minimizer position, or -1 for a periodic span (tied minimum)."""
        kmer_hashes = hash_word_ngrams(codes.astype(np.uint64), self.gram)
        last_min, first_min = (
            word_index.window_minima(kmer_hashes, self.gram, self.span, leftmost)
            for leftmost in (False, True)
        )
        return kmer_hashes.view(np.int64), np.where(first_min == last_min, last_min, -1)


def _encode_texts(texts: DataFrame) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"], WHITESPACE_TRANSLATION)
        return [
            batch["row_key"],
            to_binary_array(words.hashes().astype(CODE_DTYPE), words.bounds),
        ]

    return map_slices(texts, encode_batch, f"row_key {ROW_KEY_TYPE}, codes BINARY")


def _filter_by_row_keys(encoded: DataFrame, row_keys: DataFrame) -> DataFrame:
    filtered = encoded.join(
        broadcast_if_small(checkpoint_reliably(row_keys.distinct())),
        "row_key",
        "left_semi",
    )
    return filtered.dropDuplicates(["row_key"])


def _sample_seeds(
    row: pa.RecordBatch, settings: SeedSettings
) -> tuple[Entries, np.ndarray, np.ndarray]:
    """Return a block's sampled seeds tagged with their origin, each seed's text index, and the periodic texts' indices."""
    block = unpack_block(row, SpanConfig(settings.min_words))
    row_keys = row["row_keys"].flatten()
    kmer_hashes, minimizers = settings.choices(block.codes, block)
    seed_positions = winnow(minimizers)
    periodic_starts = np.flatnonzero(block.starts_run(settings.span) & (minimizers < 0))
    text_indices = block.text_of(seed_positions)
    doc_ids, text_hashes = row_keys.take(text_indices).flatten()
    origins = [
        *map(np.asarray, (doc_ids.is_valid(), doc_ids.fill_null(0), text_hashes)),
        seed_positions - block.bounds[text_indices],
    ]
    seeds = Entries(
        kmer_hashes[seed_positions].view(np.uint64),
        np.zeros(len(seed_positions), np.uint8),
        np.rec.fromarrays(origins, _ORIGIN_DTYPE),
    )
    return seeds, text_indices, np.unique(block.text_of(periodic_starts))


def _build_anchor_chains(
    encoded: DataFrame, settings: SeedSettings, checkpoint: CheckpointFn
) -> DataFrame:
    """Return one row per chain, with `row_key`, `source`, and the anchor positions `places` and `source_places`.

    A periodic span has no seed, so a document containing one gets an empty chain with itself as the source.
    """
    blocks, n_words = pack_blocks(
        encoded.withColumn("passages", F.lit(None).cast(PASSAGES_TYPE)), checkpoint
    )
    # Winnowing has an expected density of 2 / (w + 1) for w k-mers per span. A duplicate seed has differing origins (VARIED).
    key_filter = KeyFilter(
        2 * n_words // (settings.span - settings.gram + 2), _ORIGIN_DTYPE, VARIED
    )

    def build_chains(row: pa.RecordBatch) -> Iterable:
        seeds, text_indices, periodic_texts = _sample_seeds(row, settings)
        matched, first_seen = key_filter.look_up(seeds.keys, row)
        duplicates = (
            values[first_seen.flags & FIRST_FLAG == 0]
            for values in (
                text_indices[matched],
                seeds.tags["place"][matched],
                first_seen.tags,
            )
        )
        row_keys = [tuple(key.values()) for key in row["row_keys"][0].as_py()]
        anchors_by_pair = defaultdict(list)
        for text_index, position, (has_id, doc_id, text_hash, source_position) in zip(
            *(values.tolist() for values in duplicates)
        ):
            anchors_by_pair[
                row_keys[text_index], (doc_id if has_id else None, text_hash)
            ].append((position, source_position))
        chains = [
            (*pair, *zip(*chain))
            for pair, anchors in anchors_by_pair.items()
            for chain in chain_anchors(anchors)
        ]
        return zip(
            *chains,
            *(
                (row_keys[text_index], row_keys[text_index], (), ())
                for text_index in periodic_texts
            ),
        )

    blocks_with_lookups = key_filter.answered(
        blocks, ["block"], lambda row: _sample_seeds(row, settings)[:2], checkpoint
    )
    schema = f"row_key {ROW_KEY_TYPE}, source {ROW_KEY_TYPE}, places ARRAY<INT>, source_places ARRAY<INT>"
    return map_blocks(blocks_with_lookups, build_chains, schema)


def _anchors(docs_with_seeds: DataFrame) -> DataFrame:
    """Pair each later occurrence of a seed (`row_key`, `place`) with its first occurrence (`source`, `source_place`)."""
    seeds = docs_with_seeds.select("row_key", F.inline("seeds"))
    first_seen = seeds.groupBy("seed").agg(
        F.min(F.struct("row_key", "place")).alias("first"), F.count("*").alias("n")
    )
    first_seen = checkpoint_reliably(first_seen.filter("n > 1"))
    duplicates = salted_join(
        seeds, first_seen, "seed", hot_keys(first_seen, "seed", F.col("n"))
    )
    duplicates = duplicates.filter(F.struct("row_key", "place") != F.col("first"))
    return duplicates.selectExpr(
        "row_key",
        "place",
        "end",
        "first.row_key AS source",
        "first.place AS source_place",
    )


def _attach_source_excerpts(
    chains: DataFrame, encoded: DataFrame, margin: int
) -> DataFrame:
    """Collect the chains per document, attaching to each only the source excerpt that its alignment can reach."""
    hot_sources = count_and_find_hot_keys(chains, "source")
    offset = F.greatest(F.array_min("source_places") - margin, F.lit(0))
    length = F.array_max("source_places") + margin - offset
    excerpt = F.substring(
        "codes", offset * CODE_DTYPE.itemsize + 1, length * CODE_DTYPE.itemsize
    )
    chain = F.struct(
        "places",
        "source_places",
        F.col("source.doc_id").alias("source_id"),
        offset.alias("offset"),
        F.when(F.col("source") != F.col("row_key"), excerpt).alias("excerpt"),
    )
    chains_with_sources = salted_join(
        chains, encoded.withColumnRenamed("row_key", "source"), "source", hot_sources
    )
    return chains_with_sources.groupBy("row_key").agg(
        F.sort_array(F.collect_list(chain)).alias("chains")
    )


def _align_chains(
    codes: np.ndarray, chains: list[dict], min_words: int
) -> tuple[list[tuple], np.ndarray]:
    """Align a document's chains, longest first, skipping covered matches. Return the passages and a word coverage mask."""
    code_list = codes.tolist()
    covered = np.zeros(len(codes), bool)
    passages = []
    for chain in sorted(chains, key=lambda chain: -len(chain["places"])):
        positions, offset = chain["places"], chain["offset"]
        if (
            chain["excerpt"] is None
            or covered[
                max(positions[0] - min_words, 0) : positions[-1] + min_words
            ].all()
        ):
            continue
        anchors = [
            (position, source_position - offset)
            for position, source_position in zip(positions, chain["source_places"])
        ]
        for match in align(
            code_list,
            np.frombuffer(chain["excerpt"], CODE_DTYPE).tolist(),
            anchors,
            min_words,
        ):
            if not covered[match.start : match.end].all():
                covered[match.start : match.end] = True
                passages.append(
                    (
                        match.start,
                        match.end,
                        chain["source_id"],
                        match.source_start + offset,
                        match.edits,
                    )
                )
    return passages, covered


def _find_unseeded_runs(
    codes: np.ndarray,
    word_index: WordIndex,
    anchor_positions: list[int],
    covered: np.ndarray,
    settings: SeedSettings,
) -> np.ndarray:
    """Return the starts of `min_words`-word runs that are not fully covered and contain no first occurrence of a seed."""

    def rolling_any(mask: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = sizes_to_offsets(mask)
        return prefix_sums[length : length + n_runs] > prefix_sums[:n_runs]

    n_runs = max(len(codes) - settings.min_words + 1, 0)
    _, minimizers = settings.choices(codes, word_index)
    is_first = np.ones(len(codes), bool)
    is_first[anchor_positions] = False
    has_first_occurrence = rolling_any(
        (minimizers >= 0) & is_first[minimizers], settings.min_words - settings.span + 1
    )
    is_run_start = word_index.starts_run(settings.min_words)[:n_runs]
    return np.flatnonzero(
        is_run_start & ~has_first_occurrence & rolling_any(~covered, settings.min_words)
    )


def _group_overlapping_repeats(
    run_hashes: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group of identical overlapping runs, in order. Periodic text has few groups."""
    order = np.argsort(run_hashes, kind="stable")
    is_boundary = np.ones(len(run_hashes) + 1, bool)
    is_boundary[1:-1] = (np.diff(run_hashes[order]) != 0) | (
        np.diff(starts[order]) >= length
    )
    first_indices = order[is_boundary[:-1]]
    last_indices = order[is_boundary[1:]]
    return np.sort(first_indices), last_indices[np.argsort(first_indices)]


def _align_documents(docs: DataFrame, settings: SeedSettings) -> DataFrame:
    """Return each document's aligned `passages` and, as `seeds`, the full-length runs left for the exact-match join."""

    def align_batch(batch: pa.RecordBatch) -> list:
        codes, offsets = from_binary_array(batch["codes"], CODE_DTYPE)
        word_index = WordIndex(offsets)
        passages = []
        anchor_positions = []
        covered = np.empty(len(codes), bool)
        for (start, end), chains in zip(
            itertools.pairwise(offsets.tolist()), batch["chains"].to_pylist()
        ):
            doc_passages, covered[start:end] = _align_chains(
                codes[start:end], chains or [], settings.min_words
            )
            passages.append(doc_passages)
            anchor_positions += [
                start + position
                for chain in chains or []
                for position in chain["places"]
            ]
        starts = _find_unseeded_runs(
            codes, word_index, anchor_positions, covered, settings
        )
        run_hashes = hash_word_ngrams(codes.astype(np.uint64), settings.min_words).view(
            np.int64
        )[starts]
        first_indices, last_indices = _group_overlapping_repeats(
            run_hashes, starts, settings.min_words
        )
        ranges = {
            "place": word_index.place_of(starts[first_indices]),
            "end": word_index.place_of(starts[last_indices]) + settings.min_words,
        }
        seeds = pa.record_batch(
            {"seed": run_hashes[first_indices]} | ranges
        ).to_struct_array()
        return [
            batch["row_key"],
            passages,
            to_list_array(seeds, starts[first_indices].searchsorted(offsets)),
        ]

    return map_slices(
        docs,
        align_batch,
        f"row_key {ROW_KEY_TYPE}, passages {PASSAGES_TYPE}, seeds {_SEEDS_TYPE}",
        "codes",
        2**16,
    )


def _merge_exact_anchors(anchors: DataFrame) -> DataFrame:
    """Merge consecutive exact-match anchors into passages using gaps-and-islands grouping."""
    island_id = F.col("place") - F.row_number().over(
        Window.partitionBy("row_key", "source").orderBy("place")
    )
    islands = (
        anchors.filter("row_key != source")
        .withColumn("streak", island_id)
        .groupBy("row_key", "source", "streak")
    )
    return islands.agg(
        F.min("place").alias("start"),
        F.max("end").alias("end"),
        F.min_by("source_place", "place").alias("source_start"),
    ).selectExpr(
        "row_key",
        "start",
        "end",
        "source.doc_id AS source_id",
        "source_start",
        "0 AS edits",
    )


def _find_sampled_repeats(
    encoded: DataFrame, settings: SeedSettings, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the `passages` per `row_key` found from sampled seeds, plus all exact duplicates."""
    with interim() as temp_checkpoint:
        chains = checkpoint(_build_anchor_chains(encoded, settings, temp_checkpoint))
    encoded = _filter_by_row_keys(
        encoded, chains.select(F.explode(F.array("row_key", "source")).alias("row_key"))
    )
    excerpts = _attach_source_excerpts(chains, encoded, margin=2 * settings.min_words)
    aligned = checkpoint(
        _align_documents(encoded.join(excerpts, "row_key", "left"), settings)
    )
    exact_matches = _merge_exact_anchors(_anchors(aligned))
    passages = aligned.select("row_key", F.inline("passages")).unionByName(
        exact_matches
    )
    sorted_passages = F.sort_array(F.collect_list(F.struct(*passages.columns[1:])))
    return passages.groupBy("row_key").agg(sorted_passages.alias("passages"))


def _drop_nested_passages(repeats: DataFrame) -> DataFrame:
    """Return one row per `row_key`, dropping `passages` contained in another. Ties go to the earliest source."""
    earliest_source = F.min(F.struct("source_id", "source_start", "edits")).alias(
        "origin"
    )
    ranges = (
        repeats.select("row_key", F.inline("passages"))
        .groupBy("row_key", "start", "end")
        .agg(earliest_source)
    )
    preceding_rows = (
        Window.partitionBy("row_key")
        .orderBy("start", F.desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = ranges.withColumn("reached", F.max("end").over(preceding_rows)).filter(
        "end > coalesce(reached, 0)"
    )
    sorted_passages = F.sort_array(F.collect_list(F.struct("start", "end", "origin.*")))
    return outermost.groupBy("row_key").agg(sorted_passages.alias("passages"))


def find_repeats(docs: DataFrame, settings: SeedSettings = SeedSettings()) -> DataFrame:
    """Return `row_key` and `passages` for each document that partly or fully duplicates an earlier one.

    Documents are ordered by id, nulls first, with ties broken by text hash. Words are split on ASCII
    whitespace and compared case-insensitively for A-Z. Each passage has the word offsets `start` and `end`
    (0-based, end exclusive), `source_id`, `source_start` and `edits` (at most one per five words).

    After the passages are removed, no run of `min_words` input words remains intact in two documents.
    Near-duplicates are searched for in every earlier document, regardless of where else their seeds occur. However,
    text that is itself removed from the earlier document matches only through the seeds that first occurred there.
    A match needs five consecutive unedited words at both ends and within every `min_words` words, which an edit
    rate below one in five leaves. Words between two removed passages may remain if they are too few to form a passage.

    Duplicates within a single document are ignored, rows with the same id and text count as one document, and
    null text has no passages. Very long texts are searched in full and need tens of times their size in memory.
    """
    texts = select_texts(docs, row_key())
    span_config = SpanConfig(settings.min_words)
    with interim() as checkpoint:
        with interim() as temp_checkpoint:
            encoded = temp_checkpoint(_encode_texts(texts))
            sampled_repeats = checkpoint_reliably(
                _find_sampled_repeats(encoded, settings, temp_checkpoint)
            )
            blocks, n_words = pack_blocks(
                encoded.join(broadcast_if_small(sampled_repeats), "row_key", "left"),
                checkpoint,
            )
        group_assignments = assign_candidate_groups(blocks, n_words, span_config)
    if group_assignments.isEmpty():
        return _drop_nested_passages(sampled_repeats)
    return _drop_nested_passages(
        sampled_repeats.union(
            find_edited_passages(
                group_assignments, texts, span_config, settings.block_size
            )
        )
    )


def _remove_passages(text: pa.Array, passages: list[dict]) -> str:
    """Remove `passages` from a single text. At each gap, keep the whitespace from the side with more newlines."""
    words = Words.of(text, WHITESPACE_TRANSLATION)
    data = text[0].as_buffer().to_pybytes()
    keep_mask = np.ones(len(words.starts), bool)
    for passage in passages:
        keep_mask[passage["start"] : passage["end"]] = False
    kept_ranges = (
        np.flatnonzero(np.diff(keep_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    segments = [
        data[words.starts[start] : words.ends[end - 1]] for start, end in kept_ranges
    ]
    for index, ((_, end), (next_start, _)) in enumerate(
        itertools.pairwise(kept_ranges)
    ):
        separators = (
            data[words.ends[position - 1] : words.starts[position]]
            for position in (end, next_start)
        )
        segments[index] += max(separators, key=lambda separator: separator.count(b"\n"))
    return b"".join(segments).decode()


def _remove_passages_column(text: Column, passages: Column) -> Column:
    @F.arrow_udf("string")
    def remove_passages_udf(texts: pa.Array, passage_lists: pa.Array) -> pa.Array:
        cleaned = [
            doc_passages and _remove_passages(texts[i : i + 1], doc_passages)
            for i, doc_passages in enumerate(passage_lists.to_pylist())
        ]
        return pa.array(cleaned, pa.string())

    # Mark the UDF nondeterministic so that a filter on the result does not make the optimizer evaluate it twice.
    return F.coalesce(
        remove_passages_udf.asNondeterministic()(
            F.when(passages.isNotNull(), text), passages
        ),
        text,
    )


def remove_repeats(
    docs: DataFrame,
    settings: SeedSettings = SeedSettings(),
    passages_col: str = "passages",
) -> DataFrame:
    """Remove the passages found by `find_repeats` from `text` and list them in the column `passages_col`.

    Documents without duplicate passages are unchanged, null text stays null, and a full duplicate ends up with
    empty text. All other columns are preserved, except that an existing `passages_col` column is replaced.
    """
    repeats = broadcast_if_small(
        checkpoint_reliably(
            find_repeats(docs, settings).withColumnRenamed("passages", passages_col)
        )
    )
    docs_with_passages = (
        docs.drop(passages_col)
        .join(repeats, row_key() == repeats["row_key"], "left")
        .drop(repeats["row_key"])
    )
    cleaned_text = _remove_passages_column(
        F.col("text").cast("string"), F.col(passages_col)
    )
    return docs_with_passages.withColumns(
        {"text": cleaned_text, passages_col: F.coalesce(passages_col, F.array())}
    )
