"""Shingle sets, bottom-k sketches and near-duplicate clustering within a bounded block of documents."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tamiz.llm.kernels.arrays import sizes_to_offsets, row_sums, ragged_indices
from tamiz.llm.kernels.words import WHITESPACE_TRANSLATION, Words, hash_word_ngrams


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`.

    A sketch holds the `sketch_size` smallest hashes of a set. Sketch-based filters are conservative:
    they drop a true match with a probability below `miss_rate`.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.least_sketch_overlap() == 0:
            raise ValueError(
                "percent must be from 1 to 100, and a low one needs a larger sketch"
            )

    def least_sketch_overlap(self) -> int:
        """Return the minimum overlap of two matching sets within their union's sketch, allowing for `miss_rate`."""
        k, p = self.sketch_size, self.percent / 100
        cdf = itertools.accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return next(
            n for n, probability in enumerate(cdf) if probability > self.miss_rate
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, sorted so that the sketch is a prefix of the set."""
        words = Words.of(texts, WHITESPACE_TRANSLATION)
        hashes = words.hashes()
        shingles = hash_word_ngrams(hashes, self.shingle_words).view(np.int64)
        sets = []
        for start, end in itertools.pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                values = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(values[np.concatenate([[True], values[1:] != values[:-1]])])
            else:
                sets.append(
                    hash_word_ngrams(hashes[start:end], max(end - start, 1)).view(
                        np.int64
                    )
                )
        return sets

    def link(
        self, values: np.ndarray, offsets: np.ndarray, n_probes: int = 0
    ) -> np.ndarray:
        """Return the connected component label of each set in the match graph.

        If `n_probes` is nonzero, the first `n_probes` sets are compared only against the remaining sets. Sets
        that are already connected are not compared, so a block of near-duplicates needs a single pass.
        """
        distinct, codes = np.unique(values, return_inverse=True)
        sizes = np.diff(offsets)
        pad_code = len(distinct)
        min_overlap = self.least_sketch_overlap()
        positions = offsets[:-1, None] + np.arange(self.sketch_size)
        sketches = np.where(
            positions < offsets[1:, None], codes.take(positions, mode="clip"), pad_code
        )
        labels = np.arange(len(sizes))
        for probe in range(n_probes or len(sizes) - 1):
            start = n_probes or probe + 1
            candidates = start + np.flatnonzero(labels[start:] != labels[probe])
            n_intersection, n_union = _union_sketch_counts(
                sketches[probe], sketches[candidates], pad_code
            )
            candidates = candidates[
                (n_intersection >= min_overlap)
                | (100 * n_intersection >= self.percent * n_union)
            ]
            if len(candidates):
                in_probe = np.zeros(pad_code, bool)
                in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
                candidate_idx, element_idx = ragged_indices(sizes[candidates])
                overlap = row_sums(
                    in_probe[codes[offsets[candidates][candidate_idx] + element_idx]],
                    sizes_to_offsets(sizes[candidates]),
                )
                matches = candidates[
                    100 * overlap
                    >= self.percent * (sizes[probe] + sizes[candidates] - overlap)
                ]
                labels[np.isin(labels, labels[matches])] = labels[probe]
        return labels

    def screen(
        self,
        probe_bitmaps: list[bytes],
        probe_sizes: np.ndarray,
        build_bitmaps: list[bytes],
        build_sizes: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield probe indices with the build-side candidates that pass the `parities` filter (no false negatives)."""
        for (probe_ids, probe_matrix), (build_ids, build_matrix) in itertools.product(
            _group_bitmaps_by_width(probe_bitmaps),
            _group_bitmaps_by_width(build_bitmaps),
        ):
            probe_matrix, build_matrix = (
                _fold_bitmaps(bitmaps, min(len(probe_matrix), len(build_matrix)))
                for bitmaps in (probe_matrix, build_matrix)
            )
            sizes = build_sizes[build_ids]
            for probe_id, bitmap in zip(probe_ids, probe_matrix.T):
                distances = np.bitwise_count(build_matrix ^ bitmap[:, None]).sum(
                    axis=0, dtype=np.int32
                )
                max_distances = (
                    (sizes + probe_sizes[probe_id])
                    * (100 - self.percent)
                    // (100 + self.percent)
                )
                if len(candidates := build_ids[distances <= max_distances]):
                    yield probe_id, candidates


def parities(values: np.ndarray) -> bytes:
    """Hash a set into a bitmap of four to eight bits per member, each holding the parity of its bucket's count.

    Shared members cancel out, so the Hamming distance between two bitmaps never exceeds the size of the
    symmetric difference of their sets (Sandes et al., 2020).
    """
    n_bits = max(1 << (4 * len(values) - 1).bit_length(), 64)
    return np.packbits(
        np.bincount(values & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def _fold_bitmaps(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold bitmaps, stored one per column, down to `width` 64-bit words."""
    return np.bitwise_xor.reduce(bitmaps.reshape(-1, width, bitmaps.shape[1]))


def _group_bitmaps_by_width(
    bitmaps: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group bitmaps by length, yielding each group's indices and a matrix with one bitmap per column."""
    lengths = np.array(list(map(len, bitmaps)))
    for indices in (np.flatnonzero(lengths == length) for length in np.unique(lengths)):
        yield indices, np.column_stack(
            [np.frombuffer(bitmaps[index], np.uint64) for index in indices]
        )


def _union_sketch_counts(
    sketch: np.ndarray, candidates: np.ndarray, pad_code: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the shared and total values in the sketch of each union. Their ratio estimates Jaccard similarity."""
    merged = np.sort(
        np.hstack([candidates, np.broadcast_to(sketch, candidates.shape)]), axis=1
    )
    is_first = np.diff(merged, axis=1, prepend=-1) != 0
    in_sketch = (np.cumsum(is_first, axis=1) <= len(sketch)) & (merged != pad_code)
    return (in_sketch & ~is_first).sum(axis=1), (in_sketch & is_first).sum(axis=1)
