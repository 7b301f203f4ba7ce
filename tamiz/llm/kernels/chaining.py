"""Collinear chaining of the seed matches between two texts, and word-level alignment along each chain."""

import bisect
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Chaining score per seed. It offsets a gap of this many words, summed over both texts.
_SEED_SCORE = 150
# Penalty per edit. An alignment scores 1 per word, so at most a fifth of its words can be edited.
_EDIT_COST = 5
_X_DROP = 2 * _EDIT_COST
_MAX_GAP_WORDS = 12
# Shortest run of matching words that outweighs an edit, so every alignment starts and ends with such a run.
MIN_EXACT_MATCH_WORDS = _EDIT_COST
_HASH_MULTIPLIER = np.uint16(0x9E37)

Anchor = tuple[int, int]


class _MaxFenwickTree:
    """Fenwick tree supporting increase-only point updates and prefix-maximum queries in O(log n)."""

    def __init__(self, size: int) -> None:
        self.tree = [(0, -1)] * (size + 1)

    def offer(self, rank: int, entry: tuple[int, int]) -> None:
        rank += 1
        while rank < len(self.tree):
            self.tree[rank] = max(self.tree[rank], entry)
            rank += rank & -rank

    def greatest_below(self, rank: int) -> tuple[int, int]:
        prefix_max = self.tree[0]
        while rank:
            prefix_max = max(prefix_max, self.tree[rank])
            rank &= rank - 1
        return prefix_max


def max_allowed_edits[T](n_words: T) -> T:
    """Return the maximum edits in an alignment segment, whose score may drop at either end and recover later."""
    return (n_words + 2 * _X_DROP) // _EDIT_COST


def find_exact_match_anchors(
    text: Sequence[int], source: Sequence[int]
) -> list[Anchor]:
    """Return sorted anchors at both ends of every exact match of at least `MIN_EXACT_MATCH_WORDS` words."""
    is_seed = np.pad(np.equal.outer(text, source), (1, MIN_EXACT_MATCH_WORDS))
    for _ in range(MIN_EXACT_MATCH_WORDS - 1):
        is_seed = is_seed[:-1, :-1] & is_seed[1:, 1:]
    x, y = np.divmod(np.flatnonzero(is_seed), is_seed.shape[1])
    is_end = ~(is_seed[x - 1, y - 1] & is_seed[x + 1, y + 1])
    return list(zip((x[is_end] - 1).tolist(), (y[is_end] - 1).tolist()))


def chain_anchors(anchors: list[Anchor]) -> Iterator[list[Anchor]]:
    """Split (text position, source position) anchors, sorted by text position, into chains increasing in both.

    A chain scores for each seed and is penalized for the words between seeds. The gap penalty separates into one
    term per anchor, so the best predecessor is a prefix-maximum query. The best chain is yielded first.
    """
    source_positions = sorted(source_pos for _, source_pos in anchors)
    max_tree = _MaxFenwickTree(len(anchors))
    scores = []
    predecessors = []
    for index, (text_pos, source_pos) in enumerate(anchors):
        rank = bisect.bisect_left(source_positions, source_pos)
        prefix_max, predecessor = max_tree.greatest_below(rank)
        carried_score = prefix_max - text_pos - source_pos
        scores.append(_SEED_SCORE + max(carried_score, 0))
        predecessors.append(predecessor if carried_score > 0 else -1)
        max_tree.offer(rank, (scores[index] + text_pos + source_pos, index))
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


class Alignment(NamedTuple):
    """An alignment of `text[start:end]` to `source[source_start:source_end]` with `edits` word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def score(self) -> int:
        """Alignment length minus the edit penalty."""
        return self.end - self.start - _EDIT_COST * self.edits


def _get_lookahead_words(
    words: Sequence[int], start: int, n_consumed: int, step: int
) -> Sequence[int]:
    """Return the words an extension can reach before terminating if none of them match."""
    first = start + step * n_consumed
    n_lookahead = _X_DROP // (_EDIT_COST - 1) + 1
    return (
        words[first : first + n_lookahead + 1]
        if step > 0
        else words[max(first - n_lookahead, 0) : first + 1]
    )


def _extend_from_anchor(
    text: Sequence[int], source: Sequence[int], anchor: Anchor, step: int
) -> tuple[int, int, int]:
    """Return the best X-drop extension from an anchor as (text words, source words, edits).

    `step` is 1 to extend forwards or -1 to extend backwards. For each edit count, every diagonal is followed
    while the words match, and is pruned once its score drops more than `_X_DROP` below the best.
    """
    x, y = anchor if step > 0 else (anchor[0] - 1, anchor[1] - 1)
    text_remaining, source_remaining = (
        (len(text) - x, len(source) - y) if step > 0 else anchor
    )
    best = (0, 0, 0)
    best_score = 0
    frontier = {0: 0}
    edits = 0
    while frontier:
        if edits == 1 and set(_get_lookahead_words(text, x, best[0], step)).isdisjoint(
            _get_lookahead_words(source, y, best[0], step)
        ):
            break
        next_frontier: dict[int, int] = {}
        for diagonal, start_n in frontier.items():
            n = start_n
            limit = min(text_remaining, source_remaining - diagonal)
            while n < limit and text[x + step * n] == source[y + step * (n + diagonal)]:
                n += 1
            score = n + min(diagonal, 0) - _EDIT_COST * edits
            if n > start_n and score > best_score:
                best, best_score = (n, n + diagonal, edits), score
            if score >= best_score - _X_DROP:
                for next_diagonal, next_n in (
                    (diagonal, n + 1),
                    (diagonal - 1, n + 1),
                    (diagonal + 1, n),
                ):
                    if next_n > next_frontier.get(next_diagonal, -1):
                        next_frontier[next_diagonal] = next_n
        frontier, edits = next_frontier, edits + 1
    return best


def _edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for (diagonal, above), right_word in zip(itertools.pairwise(prev_row), right):
            row.append(
                min(diagonal + (left_word != right_word), above + 1, row[-1] + 1)
            )
    return row[-1]


def _merge_alignments(
    text: Sequence[int], source: Sequence[int], left: Alignment, right: Alignment
) -> Alignment | None:
    """Merge two alignments if the gap between them is short and the result outscores both; otherwise return None."""
    gaps = right.start - left.end, right.source_start - left.source_end
    if not 0 <= min(gaps) <= max(gaps) <= _MAX_GAP_WORDS:
        return None
    edits = _edit_distance(
        text[left.end : right.start], source[left.source_end : right.source_start]
    )
    merged = Alignment(
        left.start,
        right.end,
        left.source_start,
        right.source_end,
        left.edits + edits + right.edits,
    )
    return merged if merged.score > max(left.score, right.score) else None


def align(
    text: Sequence[int], source: Sequence[int], chain: list[Anchor], min_words: int
) -> list[Alignment]:
    """Return the local alignments of at least `min_words` words between the text and source along a chain."""
    alignments: list[Alignment] = []
    last_anchor = 0, 0
    for text_pos, source_pos in chain:
        if alignments and text_pos < alignments[-1].end:
            is_long_enough = alignments[-1].end - alignments[-1].start >= min_words
            if (
                is_long_enough
                or text[last_anchor[0] : text_pos]
                == source[last_anchor[1] : source_pos]
            ):
                continue
        last_anchor = text_pos, source_pos
        left, right = (
            _extend_from_anchor(text, source, (text_pos, source_pos), step)
            for step in (-1, 1)
        )
        candidate = Alignment(
            text_pos - left[0],
            text_pos + right[0],
            source_pos - left[1],
            source_pos + right[1],
            left[2] + right[2],
        )
        if alignments and (
            merged := _merge_alignments(text, source, alignments[-1], candidate)
        ):
            alignments[-1] = merged
        elif (
            not alignments
            or candidate.start < alignments[-1].start
            or candidate.end > alignments[-1].end
        ):
            alignments.append(candidate)
    return [
        alignment
        for alignment in alignments
        if alignment.end - alignment.start >= min_words
    ]


def _rolling_all(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Return the bitwise AND over each sliding window of `window_size` rows."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        flags = flags[:-step] & flags[step:]
        width = width + step
    return flags


def _find_reachable_seeds(texts: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Flag seeds whose bigrams all occur nearby in the source, up to the first gap too long to bridge."""
    bigrams, source_bigrams = (
        _HASH_MULTIPLIER * words[:-1] + words[1:] for words in (texts, sources)
    )
    has_bigram = np.zeros(bigrams.shape, bool)
    for diagonal in range(len(sources) - len(texts) + 1):
        has_bigram |= source_bigrams[diagonal : diagonal + len(bigrams)] == bigrams
    has_seed = _rolling_all(has_bigram, MIN_EXACT_MATCH_WORDS - 1)
    is_gap = _rolling_all(
        np.pad(~has_bigram, ((0, _MAX_GAP_WORDS), (0, 0))), _MAX_GAP_WORDS + 2
    )
    return has_seed & ~np.logical_or.accumulate(is_gap[: len(has_seed)])


def is_in_candidate_passage(has_bigram: np.ndarray, min_words: int) -> np.ndarray:
    """Flag seed positions between two seeds that span at least `min_words` words with no gap too long to bridge.

    Each row of `has_bigram` is a bitset for one bigram of the text, with a bit set for each source that contains it
    anywhere. Any source rejected here also fails `may_extend`, but this checks 64 sources per machine word.
    """
    has_seed = _rolling_all(has_bigram, MIN_EXACT_MATCH_WORDS - 1)
    n_seeds = min_words - MIN_EXACT_MATCH_WORDS + 1
    is_bridgeable = ~_rolling_all(
        np.pad(~has_bigram, ((0, _MAX_GAP_WORDS), (0, 0))), _MAX_GAP_WORDS + 2
    )
    after_seed = has_seed.copy()
    before_seed = has_seed
    for forward_idx, backward_idx in zip(
        range(1, len(has_seed)), reversed(range(len(has_seed) - 1))
    ):
        after_seed[forward_idx] |= (
            after_seed[forward_idx - 1] & is_bridgeable[forward_idx]
        )
        before_seed[backward_idx] |= (
            before_seed[backward_idx + 1] & is_bridgeable[backward_idx]
        )
    is_span_start = _rolling_all(after_seed & before_seed, n_seeds)
    return ~_rolling_all(
        ~np.pad(is_span_start, ((n_seeds - 1, n_seeds - 1), (0, 0))), n_seeds
    )


def find_unbridgeable_gaps(
    seed_positions: np.ndarray, has_trigram: np.ndarray
) -> np.ndarray:
    """Return True for each pair of consecutive `seed_positions` that no alignment can connect.

    Outside the trigrams shared with the source, at least every third word is an edit, which only a seed can offset.
    """
    is_uncovered = np.convolve(has_trigram, np.ones(3))[: len(has_trigram)] == 0
    n_uncovered = np.cumsum(is_uncovered[1:] & is_uncovered[:-1])
    return np.diff(n_uncovered[seed_positions]) * (_EDIT_COST - 3) > 3 * _X_DROP


def _banded_alignment_scores(texts: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Return the best banded alignment score up to the end of the seed at each word position."""
    penalty = _EDIT_COST - 1
    band_radius = (len(sources) - len(texts)) // 2
    scores = (
        -penalty
        * np.abs(np.arange(-band_radius, band_radius + 1, dtype=np.int16))[:, None]
    )
    best_scores = []
    for i, words in enumerate(texts):
        edit_scores = scores - penalty
        scores = edit_scores + np.int16(_EDIT_COST) * (
            sources[i : i + len(scores)] == words
        )
        np.maximum(scores[:-1], edit_scores[1:], out=scores[:-1])
        for gap_size in (1 << power for power in range(_MAX_GAP_WORDS.bit_length())):
            np.maximum(
                scores[gap_size:],
                scores[:-gap_size] - penalty * gap_size,
                out=scores[gap_size:],
            )
        best_scores.append(scores.max(axis=0))
    return np.array(best_scores[MIN_EXACT_MATCH_WORDS - 1 :])


def may_extend(
    texts: np.ndarray, sources: np.ndarray, band_radius: int, min_words: int
) -> np.ndarray:
    """Prefilter rows of words centered on a shared seed, returning False if `align` cannot extend it to a passage.

    This is much cheaper than aligning. Moving outwards from the center, a passage must end on a seed with a score not
    far below zero, and along the way can lose little more than it gained on the opposite side. Internally, each side
    of each row becomes a column.
    """

    def split_at_seed(words: np.ndarray) -> np.ndarray:
        side_length = (words.shape[1] + MIN_EXACT_MATCH_WORDS) // 2
        return np.vstack(
            [words[:, side_length - 1 :: -1], words[:, -side_length:]]
        ).T.astype(np.uint16, order="C")

    def spans_min_words(is_end: np.ndarray) -> np.ndarray:
        furthest_end = (is_end * np.arange(len(is_end), dtype=np.int16)[:, None]).max(
            axis=0
        )
        return (
            furthest_end.reshape(2, -1).sum(axis=0) + MIN_EXACT_MATCH_WORDS >= min_words
        )

    texts, sources = split_at_seed(texts)[:-band_radius], np.pad(
        split_at_seed(sources), ((band_radius, 0), (0, 0))
    )
    has_seed = _find_reachable_seeds(texts, sources)
    if (is_candidate := spans_min_words(has_seed)).any():
        texts, sources, has_seed = (
            rows.compress(np.tile(is_candidate, 2), axis=1)
            for rows in (texts, sources, has_seed)
        )
        scores = _banded_alignment_scores(texts, sources)
        opposite_gain = np.maximum(
            np.roll(scores.max(axis=0), is_candidate.sum()), _X_DROP
        )
        is_reachable = np.logical_and.accumulate(
            scores - MIN_EXACT_MATCH_WORDS >= -_X_DROP - opposite_gain
        )
        is_candidate[is_candidate.copy()] = spans_min_words(
            has_seed & is_reachable & (scores >= -_X_DROP)
        )
    return is_candidate
