"""Suffix array construction by Lyndon prefix grouping (Baier, 2016), and repeated substring detection.

A Lyndon word is smaller than all its proper suffixes. Suffixes are first grouped by their leading byte, and the
groups are processed in descending order. When a group is processed, its members share their longest Lyndon prefix.
Each member appends that prefix to the prefix of its previous smaller suffix, which moves to a new group just above
its old one. A second, ascending pass sorts each group by what follows the prefix. No renaming or recursion is needed.

Both passes batch as many consecutive independent groups as possible, so that each NumPy call handles a few
hundred suffixes.
"""

import numpy as np

from tamiz.llm.kernels.arrays import sizes_to_offsets

_INITIAL_BATCH_SIZE = 64
_COMPARED_BYTES = 2**20


class _SuffixGroups:
    """Suffixes arranged by group in `order`. A group's id is its first slot there, and `ends` holds its end offset.

    `before` and `after` form a doubly linked list, in text order, of the suffixes in unprocessed groups, so the
    prefix of such a suffix extends to its successor in `after`. Texts are delimited by separators, which sort
    before any byte and each form their own group.
    """

    def __init__(self, symbols: np.ndarray, n_separators: int) -> None:
        n = len(symbols)
        bucket_offsets = sizes_to_offsets(np.bincount(symbols))
        self.order = np.argsort(symbols, kind="stable")
        self.slots = np.empty(n, np.intp)
        self.slots[self.order] = np.arange(n)
        self.groups = np.where(symbols == 0, self.slots, bucket_offsets[symbols])
        self.ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
        self.ends[:n_separators] = np.arange(1, n_separators + 1)
        self.before = np.arange(-1, n - 1)
        self.after = np.arange(1, n + 1)

    def independent_groups(self, start: int, end: int) -> int:
        """Return the first slot of the highest groups from `start` to `end`, no two of which have adjacent members."""
        start = self.groups[self.order[start]]
        members = self.order[start:end]
        member_groups = self.groups[members]
        previous_groups = self.groups[self.before[members]]
        blocked_group = np.minimum(member_groups, previous_groups).max(
            initial=-1, where=member_groups != previous_groups
        )
        return self.ends[blocked_group] if blocked_group >= start else start

    def process(self, start: int, end: int) -> None:
        """Finalize the independent groups in the slots from `start` to `end`.

        Adjacent members repeat their prefix and share the same previous smaller suffix. A finalized member stores
        the end of its repeats in `after` and adds the repeat count to its group id, so more repeats sort later.
        """
        members = np.sort(self.order[start:end])
        predecessors = self.before[members]
        heads = (self.groups[predecessors] < start).nonzero()[0]
        if len(heads) < len(members):
            tails = np.append(heads[1:], len(members)) - 1
            member_tails = np.repeat(tails, tails - heads + 1)
            self.after[members] = self.after[members[member_tails]]
            self.groups[members] += member_tails - np.arange(len(members))
            members = members[heads]
            predecessors = predecessors[heads]
        successors = self.after[members]
        self.after[predecessors], self.before[successors] = successors, predecessors
        self._promote(predecessors, self.groups[members])

    def _promote(self, suffixes: np.ndarray, extension_groups: np.ndarray) -> None:
        """Move suffixes into new groups at the top of their current ones, ordered by their prefix extensions."""
        keys = self.groups[suffixes] << 32 | extension_groups
        key_order = keys.argsort()
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        old_groups = keys >> 32
        target_slots = (
            self.ends[old_groups]
            - old_groups.searchsorted(old_groups, "right")
            + np.arange(len(old_groups))
        )
        np.minimum.at(self.ends, old_groups, target_slots)

        slots = self.slots[suffixes]
        self.order[slots] = -1
        displaced = self.order[target_slots]
        free_slots = slots[slots < self.ends[old_groups]]
        displaced = displaced[displaced >= 0]
        self.order[free_slots], self.slots[displaced] = displaced, free_slots
        self.order[target_slots], self.slots[suffixes] = suffixes, target_slots

        group_starts = target_slots.copy()
        group_starts[1:] *= keys[1:] != keys[:-1]
        self.groups[suffixes] = group_starts = np.maximum.accumulate(group_starts)
        self.ends[group_starts] = 0
        np.maximum.at(self.ends, group_starts, target_slots + 1)

    def emit(self, n_sorted: int) -> np.ndarray:
        """Sort each finalized group from slot `n_sorted` on by the lower-ranked suffixes that follow its prefix."""
        max_dependency_slots = np.maximum.accumulate(
            self.slots[self.after[self.order[n_sorted:]]]
        )
        group_starts = np.minimum.accumulate(self.groups[self.order][::-1])[::-1]
        base, n = n_sorted, len(self.order)
        while n_sorted < n:
            batch_end = base + max_dependency_slots.searchsorted(n_sorted)
            batch_end = group_starts[batch_end] if batch_end < n else n
            members = self.order[n_sorted:batch_end]
            members = members[
                (self.groups[members] << 32 | self.slots[self.after[members]]).argsort()
            ]
            self.order[n_sorted:batch_end], self.slots[members] = members, np.arange(
                n_sorted, batch_end
            )
            n_sorted = batch_end
        return self.order


def build_suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of `data` sorted by suffix, where each suffix stops at the end of its own text.

    Ties are broken by text order.
    """
    symbols = np.insert(data.astype(np.uint16) + 1, offsets, 0)
    groups = _SuffixGroups(symbols, len(offsets))
    end = len(symbols)
    batch_size = _INITIAL_BATCH_SIZE
    while end > len(offsets):
        start = groups.independent_groups(max(end - batch_size, len(offsets)), end)
        groups.process(start, end)
        batch_size = (batch_size + 3 * min(end - start, batch_size)) // 2 + 1
        end = start
    return (np.cumsum(symbols > 0) - 1)[groups.emit(len(offsets))[len(offsets) :]]


def repeated_windows(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions that start a `length`-byte window of their text that also occurs elsewhere.

    Each text is weighted by its entry in `copy_counts`. Equal windows are adjacent in the suffix array.
    """
    is_repeated = np.zeros(len(data), bool)
    sizes = np.diff(offsets)
    order = build_suffix_array(data, offsets)
    order = order[np.repeat(offsets[1:] - length, sizes)[order] >= order]
    if len(order):
        windows = np.ndarray(
            len(data) - length + 1,
            f"S{length}",
            np.ascontiguousarray(data),
            strides=(1,),
        )
        is_run_start = np.ones(len(order), bool)
        batch_size = _COMPARED_BYTES // length + 1
        for start in range(1, len(order), batch_size):
            batch = windows[order[start - 1 : start + batch_size]]
            is_run_start[start : start + batch_size] = batch[1:] != batch[:-1]
        run_starts = np.flatnonzero(is_run_start)
        occurrences = np.add.reduceat(np.repeat(copy_counts, sizes)[order], run_starts)
        is_repeated[order] = np.repeat(
            occurrences > 1, np.diff(run_starts, append=len(order))
        )
    return is_repeated
