"""Seed-and-extend alignment of document excerpts against earlier excerpts that contain a query seed.

An excerpt is one cell of a document plus a margin on both sides, stored as a row of word codes. Valid codes
are odd, and positions outside the document are padded with 0.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tamiz.llm.kernels.arrays import (
    is_first_occurrence,
    find_run_starts,
    ragged_indices,
)
from tamiz.llm.kernels.chaining import (
    MIN_EXACT_MATCH_WORDS,
    Alignment,
    Anchor,
    align,
    chain_anchors,
    find_unbridgeable_gaps,
    is_in_candidate_passage,
    may_extend,
    find_exact_match_anchors,
)
from tamiz.llm.kernels.stretches import SpanConfig
from tamiz.llm.kernels.words import mix, hash_word_ngrams

# Wider than the codes used for seed lookup, to limit word hash collisions in large groups of excerpts.
WIDE_CODE_DTYPE = np.dtype("<u4")
_ANCHORS_PER_ROUND = 2**16
_ANCHORS_PER_PREFILTER = 1024
_BITMAP_WORDS_PER_CHUNK = 2048


def extract_excerpts(
    word_hashes: np.ndarray, cell_starts: np.ndarray, config: SpanConfig
) -> np.ndarray:
    """Return a document's excerpts for the cells that start at the given word offsets."""
    padded = np.pad(
        word_hashes.astype(WIDE_CODE_DTYPE) | 1, (config.margin, config.width)
    )
    return sliding_window_view(padded, config.width)[cell_starts]


def _with_text_padding(excerpts: np.ndarray) -> np.ndarray:
    """Replace the zero padding with a sentinel that never matches a source excerpt."""
    return np.where(excerpts, excerpts, 2)


def _hash_ngrams(codes: np.ndarray, length: int = MIN_EXACT_MATCH_WORDS) -> np.ndarray:
    """Hash the n-gram (by default, the seed) at each position; use 0 where it extends outside the row or document."""
    padded = np.pad(codes.astype(np.uint64), ((0, 0), (0, length - 1)))
    hashes = np.pad(hash_word_ngrams(padded.ravel(), length), (0, length - 1)).reshape(
        padded.shape
    )
    return hashes[:, : codes.shape[1]] * ((codes > 0) & (padded[:, length - 1 :] > 0))


def features(excerpts: np.ndarray) -> np.ndarray:
    """Concatenate each excerpt's word codes, trigram hashes and seed hashes, with 0 for missing values."""
    return np.hstack(
        [excerpts, _hash_ngrams(excerpts, 3), _hash_ngrams(excerpts)]
    ).view(np.int64)


def may_have_source(
    excerpt: np.ndarray,
    sought: list[int],
    novel_features: np.ndarray,
    config: SpanConfig,
) -> bool:
    """Return whether a query seed falls in a passage, assuming one source has all `features` but `novel_features`."""
    words, trigrams, seeds = features(excerpt[None]).reshape(3, -1)
    is_shared = (seeds != 0) & ~np.isin(seeds, novel_features)
    if not len(shared := np.flatnonzero(is_shared)):
        return False
    is_in_long_run = np.zeros(len(words), bool)
    for run in np.split(
        shared,
        np.flatnonzero(
            find_unbridgeable_gaps(shared, ~np.isin(trigrams, novel_features))
        )
        + 1,
    ):
        start = run[0]
        end = run[-1] + MIN_EXACT_MATCH_WORDS
        is_in_long_run[start:end] = end - start >= config.min_words
    if not is_in_long_run.any():
        return False
    best_source, shared = (
        words * (is_in_long_run & ~np.isin(words, novel_features)),
        shared[is_in_long_run[shared]],
    )
    chain = [(pos, pos) for pos in shared[np.diff(shared, prepend=-2) > 1].tolist()]
    is_query_seed = np.isin(seeds, seeds[config.margin :][sought]) & is_shared
    matches = align(
        _with_text_padding(excerpt).tolist(),
        best_source.tolist(),
        chain,
        config.min_words,
    )
    return any(
        is_query_seed[match.start : match.end - MIN_EXACT_MATCH_WORDS + 1].any()
        for match in matches
    )


class ExcerptSearch:
    """Alignment search among excerpts with the same tile key. `is_open` marks each cell's unmatched query seeds."""

    def __init__(
        self,
        excerpts: np.ndarray,
        tiles: np.ndarray,
        sought: tuple[np.ndarray, ...],
        config: SpanConfig,
    ) -> None:
        """`sought` gives the rows and cell offsets of the query seeds. Other occurrences in the cell are queried too.

        Occurrences with the same neighbouring words, as in periodic text, are deduplicated to the first one.
        """
        self.spans = config
        self.tiles = tiles
        self.sources = excerpts
        self.texts = _with_text_padding(excerpts)
        cells = excerpts[
            :,
            config.margin
            - 1 : config.margin
            + config.min_words
            + MIN_EXACT_MATCH_WORDS,
        ].astype(np.uint64)
        self.seeds = (
            _hash_ngrams(cells[:, 1:])[:, : config.min_words]
            ^ tiles.view(np.uint64)[:, None]
        )
        row_seed_keys = mix(
            self.seeds + np.arange(len(excerpts), dtype=np.uint64)[:, None]
        )
        self.is_anchor = is_first_occurrence(
            row_seed_keys
            ^ cells[:, : config.min_words] << 32
            ^ cells[:, -config.min_words :]
        )
        self.is_open = np.isin(row_seed_keys, row_seed_keys[sought]) & self.is_anchor
        self._unaligned: dict[tuple[int, int], list[list[Anchor]]] = {}

    def _around(self, excerpts: np.ndarray, seed_indices: np.ndarray) -> np.ndarray:
        rows, offsets = np.divmod(seed_indices, self.spans.min_words)
        return sliding_window_view(
            excerpts, 2 * self.spans.margin - MIN_EXACT_MATCH_WORDS, 1
        )[rows, offsets + MIN_EXACT_MATCH_WORDS]

    def _seats(self, holds: np.ndarray) -> np.ndarray:
        """Return each source row's index within its tile, which is its bit position in the bitmaps."""
        source_rows = np.flatnonzero(holds)
        bit_positions = np.zeros(len(holds), np.int64)
        source_rows = source_rows[np.argsort(self.tiles[source_rows], kind="stable")]
        bit_positions[source_rows] = ragged_indices(
            np.diff(find_run_starts(self.tiles[source_rows]), append=len(source_rows))
        )[1]
        return bit_positions

    def _pair_holders(
        self, ranks: np.ndarray, holds: np.ndarray, bit_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a bitmap index: an ID for each bigram of each row, and per ID a bitmap of the sources containing it.

        Bigrams that occur in only one document of a tile all get ID 0, whose bitmap is empty.
        """
        bigrams = _hash_ngrams(self.sources, 2)[:, :-1]
        rows, offsets = np.nonzero(bigrams)
        keys = bigrams[rows, offsets] ^ self.tiles.view(np.uint64)[rows]
        order = np.argsort(keys)
        rows = rows[order]
        offsets = offsets[order]
        starts = find_run_starts(keys[order])
        is_shared = np.minimum.reduceat(ranks[rows], starts) < np.maximum.reduceat(
            ranks[rows], starts
        )
        bigram_ids = np.zeros(bigrams.shape, np.int32)
        group_ids = np.cumsum(is_shared) * is_shared
        bigram_ids[rows, offsets] = group_ids = np.repeat(
            group_ids, np.diff(starts, append=len(rows))
        )
        bitmaps = np.zeros(
            (is_shared.sum() + 1, bit_positions.max() // 64 + 1), np.int64
        )
        is_indexed = holds[rows] & (group_ids > 0)
        source_bits = bit_positions[rows[is_indexed]]
        np.bitwise_or.at(
            bitmaps.ravel(),
            group_ids[is_indexed] * bitmaps.shape[1] + source_bits // 64,
            1 << source_bits % 64,
        )
        return bigram_ids, bitmaps

    def _candidates(
        self, sought: np.ndarray, bigram_ids: np.ndarray, bitmaps: np.ndarray
    ) -> np.ndarray:
        """Return, for each query seed, a bitmap of the sources that share enough nearby bigrams to form a passage."""
        rows, offsets = np.divmod(sought, self.spans.min_words)
        (query_rows, inverse), width = (
            np.unique(rows, return_inverse=True),
            bitmaps.shape[1],
        )
        candidates = np.empty((len(sought), width), np.int64)
        chunk_size = _BITMAP_WORDS_PER_CHUNK // width + 1
        for start in range(0, len(query_rows), chunk_size):
            has_bigram = bitmaps[bigram_ids[query_rows[start : start + chunk_size]].T]
            in_passage = is_in_candidate_passage(
                has_bigram.reshape(len(has_bigram), -1), self.spans.min_words
            )[self.spans.margin :]
            chunk = slice(*inverse.searchsorted([start, start + chunk_size]))
            candidates[chunk] = in_passage.reshape(len(in_passage), -1, width)[
                offsets[chunk], inverse[chunk] - start
            ]
        return candidates

    def _anchors(
        self, ranks: np.ndarray, holds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches that pair each query seed with its earlier sources, in rank order, until it is matched.

        Identical source excerpts in a tile are deduplicated to the first. Sources not in `_candidates` are skipped.
        """
        digests = mix(
            self.sources | np.arange(self.spans.width, dtype=np.uint64) << 32
        ).sum(axis=1)
        holds = holds & is_first_occurrence(digests + self.seeds[:, 0] + holds)
        seed_ids, dense_ranks = (
            np.unique(values, return_inverse=True)[1] for values in (self.seeds, ranks)
        )
        sort_keys = (seed_ids << 32 | dense_ranks[:, None]).ravel()
        source_seeds, query_seeds = np.flatnonzero(
            self.is_anchor & holds[:, None]
        ), np.flatnonzero(self.is_open)
        source_seeds = source_seeds[np.argsort(sort_keys[source_seeds], kind="stable")]
        starts, ends = (
            sort_keys[source_seeds].searchsorted(limit)
            for limit in (seed_ids.ravel()[query_seeds] << 32, sort_keys[query_seeds])
        )
        bit_positions, n_tried = self._seats(holds), 0
        candidates = self._candidates(
            query_seeds, *self._pair_holders(ranks, holds, bit_positions)
        )
        ends *= candidates.any(axis=1)
        while len(
            pending := np.flatnonzero(
                self.is_open.ravel()[query_seeds] & (starts + n_tried < ends)
            )
        ):
            attempts = np.arange(
                n_tried,
                n_tried + min(4 * n_tried, _ANCHORS_PER_ROUND // len(pending)) + 1,
            )
            attempt_idx, pending_idx = np.nonzero(
                starts[pending] + attempts[:, None] < ends[pending]
            )
            anchors = np.stack(
                [
                    query_seeds[pending[pending_idx]],
                    source_seeds[starts[pending[pending_idx]] + attempts[attempt_idx]],
                ]
            )
            source_bits = bit_positions[anchors[1] // self.spans.min_words]
            anchors = anchors[
                :,
                candidates[pending[pending_idx], source_bits // 64] >> source_bits % 64
                & 1
                > 0,
            ]
            for batch in np.array_split(
                anchors, max(anchors.shape[1] // _ANCHORS_PER_PREFILTER, 1), axis=1
            ):
                if (is_unmatched := self.is_open.ravel()[batch[0]]).any():
                    yield batch[:, is_unmatched]
            n_tried += len(attempts)

    def _chains_along(
        self, row: int, source_row: int, diagonal: int
    ) -> list[list[Anchor]]:
        """Return the chains between two rows that have an anchor on `diagonal`. Each chain is returned only once."""
        if (row, source_row) not in self._unaligned:
            self._unaligned[row, source_row] = list(
                chain_anchors(
                    find_exact_match_anchors(self.texts[row], self.sources[source_row])
                )
            )
        on_diagonal, remaining = [], []
        for chain in self._unaligned[row, source_row]:
            (
                on_diagonal if any(y - x == diagonal for x, y in chain) else remaining
            ).append(chain)
        self._unaligned[row, source_row] = remaining
        return on_diagonal

    def passages(
        self, ranks: np.ndarray, holds: np.ndarray
    ) -> Iterator[tuple[int, int, Alignment]]:
        """Yield (row, source row, alignment) for each alignment that covers a still unmatched query seed.

        Rows must be sorted by rank. `holds` marks the eligible source rows, and a source always has the lower rank.
        """
        min_words = self.spans.min_words
        margin = self.spans.margin
        for query_seeds, source_seeds in self._anchors(ranks, holds):
            contexts = self._around(self.texts, query_seeds), self._around(
                self.sources, source_seeds
            )
            is_extendable = may_extend(*contexts, self.spans.drift, min_words)
            anchors = np.column_stack(
                [
                    *np.divmod(query_seeds[is_extendable], min_words),
                    *np.divmod(source_seeds[is_extendable], min_words),
                ]
            )
            self._unaligned.clear()
            for row, offset, source_row, source_offset in anchors.tolist():
                for chain in (
                    self._chains_along(row, source_row, source_offset - offset)
                    if self.is_open[row, offset]
                    else ()
                ):
                    for match in align(
                        self.texts[row].tolist(),
                        self.sources[source_row].tolist(),
                        chain,
                        min_words,
                    ):
                        start = max(match.start - margin, 0)
                        end = max(match.end - MIN_EXACT_MATCH_WORDS + 1 - margin, 0)
                        if self.is_open[row, start:end].any():
                            self.is_open[row, start:end] = False
                            yield row, source_row, match
