"""Seed n-grams for a block of documents, and the segments between seeds that also occur in other documents."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tamiz.llm.kernels.arrays import (
    sizes_to_offsets,
    is_first_occurrence,
    find_run_starts,
    ragged_indices,
)
from tamiz.llm.kernels.chaining import MIN_EXACT_MATCH_WORDS, max_allowed_edits
from tamiz.llm.kernels.entries import FIRST_FLAG, HAS_EARLIER, SOUGHT, VARIED, Entries
from tamiz.llm.kernels.words import WordIndex, mix, hash_word_ngrams, winnow

# Words are stored as 16-bit hashes. Collisions hide one edit in 65,536, which is tolerable as many edits are allowed.
CODE_DTYPE = np.dtype("<u2")
# A fingerprint is a seed at which a shared run may end. An anchor (`is_centre`) is a fingerprint that is not fully
# removed or is a first occurrence, and whose seed is queried by some document.
FINGERPRINT_DTYPE = np.dtype(
    [
        ("text", "<i4"),
        ("place", "<i4"),
        ("seed", "<u4"),
        ("is_uncut", "?"),
        ("is_centre", "?"),
    ]
)
SEGMENTS_PER_PARTITION = 2**18


@dataclass(frozen=True)
class SpanConfig:
    """Distances, in words, derived from the minimum passage length, which is also the cell size."""

    min_words: int

    @property
    def far(self) -> int:
        """The minimum distance at which two seeds span a full passage."""
        return max(self.min_words - MIN_EXACT_MATCH_WORDS, 1)

    @property
    def drift(self) -> int:
        """The most that edits can change the distance to the nearest far seed, which is at most `2 * far` away."""
        return max_allowed_edits(2 * self.far + MIN_EXACT_MATCH_WORDS)

    @property
    def reach(self) -> int:
        """The maximum distance to that far seed in a source document, including drift."""
        return 2 * self.far + self.drift

    @property
    def margin(self) -> int:
        """The number of context words an excerpt includes on each side of its cell."""
        return self.reach + MIN_EXACT_MATCH_WORDS

    @property
    def width(self) -> int:
        """The length of an excerpt in words."""
        return self.min_words + 2 * self.margin


@dataclass(frozen=True)
class Block(WordIndex):
    """Documents with at least one seed each. `codes` holds word hashes and `is_cut` flags words already removed."""

    codes: np.ndarray
    is_cut: np.ndarray
    spans: SpanConfig

    @cached_property
    def starts(self) -> np.ndarray:
        """The indices of the words at which a seed starts."""
        return np.flatnonzero(self.starts_run(MIN_EXACT_MATCH_WORDS))

    @cached_property
    def seeds(self) -> np.ndarray:
        """The hash of every n-gram of `MIN_EXACT_MATCH_WORDS` words, indexed by its first word."""
        return hash_word_ngrams(self.codes.astype(np.uint64), MIN_EXACT_MATCH_WORDS)

    @cached_property
    def is_uncut(self) -> np.ndarray:
        """Whether each seed n-gram contains a word that has not been removed."""
        uncut_counts = sizes_to_offsets(~self.is_cut)
        return (
            uncut_counts[MIN_EXACT_MATCH_WORDS:] > uncut_counts[:-MIN_EXACT_MATCH_WORDS]
        )

    def entries(self) -> tuple[Entries, np.ndarray]:
        """Return an entry for every seed, tagged with a hash of its adjacent words, and each seed's text index.

        A seed with the same context everywhere lies inside a longer shared run, which is detected by its endpoints.
        Some seeds are always flagged `VARIED`: those at text boundaries, those after a removed span, and the
        minimizer of every passage-length window.
        """
        minimizers = winnow(
            self.window_minima(
                self.seeds,
                MIN_EXACT_MATCH_WORDS,
                self.spans.far + MIN_EXACT_MATCH_WORDS,
            )
        )
        uncut_starts = np.flatnonzero(self.is_uncut[1:] & ~self.is_uncut[:-1]) + 1
        flags = SOUGHT * self.is_uncut
        padded_codes = np.pad(self.codes, 1)
        flags[
            np.concatenate(
                [
                    self.bounds[:-1],
                    self.bounds[1:] - MIN_EXACT_MATCH_WORDS,
                    uncut_starts,
                    minimizers,
                ]
            )
        ] |= VARIED
        context_hashes = (
            3 * padded_codes[: -MIN_EXACT_MATCH_WORDS - 1]
            + padded_codes[MIN_EXACT_MATCH_WORDS + 1 :]
        )
        text_ids = np.repeat(
            np.arange(len(self.counts)), self.counts - MIN_EXACT_MATCH_WORDS + 1
        )
        return Entries(self.seeds, flags, context_hashes).take(self.starts), text_ids

    def marks(self, starts: np.ndarray, flags: np.ndarray) -> "Marks":
        """Build fingerprints for the seeds at `starts`, keeping only the first and last duplicate within a cell."""
        seeds = self.seeds[starts]
        is_uncut = self.is_uncut[starts]
        is_anchor = (flags & HAS_EARLIER > 0) & (is_uncut | (flags & FIRST_FLAG > 0))
        columns = (
            self.text_of(starts),
            self.place_of(starts),
            seeds,
            is_uncut,
            is_anchor,
        )
        fingerprints = Marks(
            np.asarray(np.rec.fromarrays(columns, FINGERPRINT_DTYPE)), self.spans
        )
        dedup_keys = seeds + 2 * mix(fingerprints.cells.view(np.uint64)) + is_uncut
        return Marks(
            fingerprints.rows[
                is_first_occurrence(dedup_keys)
                | is_first_occurrence(dedup_keys[::-1])[::-1]
            ],
            self.spans,
        )


@dataclass(frozen=True)
class Marks:
    """`FINGERPRINT_DTYPE` rows in text order. A segment runs from an anchor to a fingerprint within `spans.reach`."""

    rows: np.ndarray
    spans: SpanConfig

    @cached_property
    def positions(self) -> np.ndarray:
        """Ascending global positions, spaced so that fingerprints from different texts are never within range."""
        return self.rows["text"].astype(np.int64) << 32 | self.rows["place"]

    @cached_property
    def cells(self) -> np.ndarray:
        """The start position of the cell that contains each fingerprint."""
        return self.positions - self.rows["place"] % self.spans.min_words

    def _within_reach(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        anchors = np.flatnonzero(self.rows["is_centre"])
        positions = self.positions
        radius = self.spans.reach
        return (
            anchors,
            positions.searchsorted(positions[anchors] - radius),
            positions.searchsorted(positions[anchors] + radius, "right"),
        )

    def in_parts(self) -> Iterator[tuple[bytes, int]]:
        """Yield the serialized rows and segment count of each partition, up to about `SEGMENTS_PER_PARTITION` segments.

        All anchors of a cell are assigned to the same partition.
        """
        anchors, window_starts, window_ends = self._within_reach()
        segment_offsets = sizes_to_offsets(window_ends - window_starts)
        cell_starts = find_run_starts(self.cells[anchors])
        for start, end in itertools.pairwise(
            [
                *cell_starts[
                    find_run_starts(
                        segment_offsets[cell_starts] // SEGMENTS_PER_PARTITION
                    )
                ],
                len(anchors),
            ]
        ):
            partition = self.rows[window_starts[start] : window_ends[end - 1]].copy()
            partition["is_centre"] = False
            partition["is_centre"][anchors[start:end] - window_starts[start]] = True
            yield partition.tobytes(), int(
                segment_offsets[end] - segment_offsets[start]
            )

    def _lies_between_cuts(self) -> np.ndarray:
        cut_positions = self.positions[~self.rows["is_uncut"]]
        far = self.spans.far
        left_rank, rank, right_rank = (
            cut_positions.searchsorted(self.positions + shift)
            for shift in (-far, 0, far)
        )
        return (left_rank < rank) & (rank < right_rank)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, in order, each segment's anchor index, its hash, and whether it queries for a source.

        An uncut (not fully removed) seed in a passage usually has another seed at least `far` away, with no long gap
        in the fingerprints between them. Otherwise both ends of the passage are near, and either an uncut end finds
        it or the seed lies between removed spans. The hash covers both seeds, the direction, and whether edits could
        stretch the segment to `far`; a shorter query segment is emitted with both values of that bit.
        """
        anchors, window_starts, window_ends = self._within_reach()
        anchor_idx, window_idx = ragged_indices(window_ends - window_starts)
        anchors, endpoints = anchors[anchor_idx], window_starts[anchor_idx] + window_idx
        seeds = self.rows["seed"].astype(np.uint64)
        is_uncut = self.rows["is_uncut"]
        offsets = self.positions[endpoints] - self.positions[anchors]
        far = self.spans.far
        hashes = mix(
            mix(seeds[anchors] << 32 | seeds[endpoints])
            + np.sign(offsets).view(np.uint64)
        )
        hashes ^= np.abs(offsets) >= far - max_allowed_edits(self.spans.min_words)
        is_far = np.abs(offsets) >= far
        is_query = is_uncut[anchors] & (
            is_far | self._lies_between_cuts()[anchors] & ~is_uncut[endpoints]
        )
        n_gaps = np.cumsum(np.diff(self.positions, prepend=0) >= self.spans.min_words)
        is_query &= n_gaps[anchors] == n_gaps[endpoints]
        short_queries = np.flatnonzero(is_query & ~is_far)
        extra_queries = anchors[short_queries], hashes[short_queries] ^ 1, True
        return tuple(
            np.insert(column, short_queries, values)
            for column, values in zip((anchors, hashes, is_query), extra_queries)
        )
