"""Character-level PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for finding words at edit distance one.

A word is encoded as a binary vector with one dimension for the first "e", one for the second "e", and so on. An
insertion or deletion flips one dimension and a substitution flips two, so the Hamming distance is at most two.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamiz.llm.kernels.arrays import sizes_to_offsets, find_run_starts, ragged_indices
from tamiz.llm.kernels.words import mix

_MAX_DISTANCE = 2
# Outside the Unicode range, so it is safe to use as a word terminator.
_END_SENTINEL = 2**21


@dataclass(frozen=True)
class Spellings:
    """Words stored as code points, each terminated by `_END_SENTINEL`. `bounds` holds their start offsets."""

    letters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array | pa.ChunkedArray) -> "Spellings":
        """Build from an array of non-null strings."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        return cls(
            np.insert(code_points, np.cumsum(lengths), _END_SENTINEL),
            sizes_to_offsets(lengths + 1),
        )

    def agreeing(self, left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
        """Return the common prefix length from each pair of positions, stopping at the end of a word."""
        prefix_lengths = np.zeros(len(left_pos), np.intp)
        active = np.arange(len(left_pos))
        while len(active):
            code_points = self.letters[left_pos]
            matches = (
                (code_points == self.letters[right_pos])
                & (code_points != _END_SENTINEL)
            ).nonzero()[0]
            active = active[matches]
            left_pos = left_pos[matches] + 1
            right_pos = right_pos[matches] + 1
            prefix_lengths[active] += 1
        return prefix_lengths

    def only_edit(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the first mismatch position of each word pair, or -1 if its edit distance is not exactly one.

        The left word must be at least as long as the right word.
        """
        left_start = self.bounds[left_ids]
        right_start = self.bounds[right_ids]
        left_end = self.bounds[left_ids + 1] - 1
        length_diff = (
            left_end - left_start - (self.bounds[right_ids + 1] - 1 - right_start)
        )
        edit_pos = self.agreeing(left_start, right_start)
        n_remaining = left_end - left_start - edit_pos - 1
        candidates = np.flatnonzero((n_remaining >= 0) & (length_diff <= 1))
        n_matched = self.agreeing(
            (left_start + edit_pos + 1)[candidates],
            (right_start + edit_pos + 1 - length_diff)[candidates],
        )
        is_single_edit = np.zeros(len(edit_pos), bool)
        is_single_edit[candidates] = n_matched == n_remaining[candidates]
        return np.where(is_single_edit, edit_pos, -1)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that hashes dimensions into `n_parts` partitions of `n_subparts` subpartitions each.

    By the pigeonhole principle, two similar vectors differ in at most `_MAX_DISTANCE // n_parts` dimensions of some
    partition. Each way of omitting that many subpartitions yields a signature, so at least one signature matches.
    More subpartitions produce more signatures, each more selective.
    """

    n_parts: int = 1
    n_subparts: int = 6

    def __post_init__(self) -> None:
        if self.n_parts < 1 or self.n_subparts <= _MAX_DISTANCE // self.n_parts:
            raise ValueError("a part needs more subparts than it may have differences")

    def signatures(self, words: Spellings) -> np.ndarray:
        """Return one row of hashes per word. Words within Hamming distance two match in at least one column."""
        word_ids, _ = ragged_indices(np.diff(words.bounds))
        sorted_keys = np.sort(word_ids << 32 | words.letters)
        _, occurrence_idx = ragged_indices(
            np.diff(find_run_starts(sorted_keys), append=len(sorted_keys))
        )
        dimensions = mix(
            ((occurrence_idx + 1) << 32 | sorted_keys & (2**32 - 1)).view(np.uint64)
        )
        subparts = np.zeros(
            (self.n_parts * self.n_subparts, len(words.bounds) - 1), np.uint64
        )
        np.add.at(
            subparts.ravel(),
            (dimensions % len(subparts)).view(np.int64) * subparts.shape[1] + word_ids,
            dimensions,
        )
        subset_size = self.n_subparts - _MAX_DISTANCE // self.n_parts
        subsets = (
            subset
            for part in np.split(subparts, self.n_parts)
            for subset in itertools.combinations(part, subset_size)
        )
        return np.column_stack(
            [
                mix(sum(subset) + np.uint64(index))
                for index, subset in enumerate(subsets)
            ]
        )


def iter_candidate_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join matrix rows on any shared key, yielding row index pairs in batches no larger than the matrix."""
    order = np.argsort(keys, axis=None)
    sorted_keys = keys.ravel()[order]
    row_ids = order // keys.shape[1]
    matches = np.arange(keys.size)
    for distance in itertools.count(1):
        matches = matches[: matches.searchsorted(keys.size - distance)]
        if not len(
            matches := matches[sorted_keys[matches] == sorted_keys[matches + distance]]
        ):
            return
        yield row_ids[matches], row_ids[matches + distance]
