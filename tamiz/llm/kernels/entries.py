"""Mergeable per-key aggregates describing the records that contain each key."""

from typing import NamedTuple

import numpy as np

from tamiz.llm.kernels.arrays import find_run_starts

# Per-key bit flags. SOUGHT: a record is querying for an earlier occurrence. VARIED: the tags differ.
# SHARED: the key occurs in multiple records. HAS_EARLIER: an earlier record than a querying one has the key.
SOUGHT, VARIED, SHARED, HAS_EARLIER = map(np.uint8, (1, 2, 4, 8))
# Per-entry flag, unlike those above: this entry is the first occurrence of its key.
FIRST_FLAG = np.uint8(16)


class Entries(NamedTuple):
    """Parallel arrays of keys, bit flags and record-supplied tags."""

    keys: np.ndarray
    flags: np.ndarray
    tags: np.ndarray

    def take(self, indices: np.ndarray) -> "Entries":
        """Select the entries at `indices`."""
        return Entries(*(column[indices] for column in self))

    def merged(self, record_ids: np.ndarray) -> tuple["Entries", np.ndarray]:
        """Aggregate by key, keeping the first tag; return the key-sorted entries and each input entry's group index.

        Entries must be ordered by `record_ids`. Pre-aggregating consecutive chunks gives the same result.
        """
        order = np.argsort(self.keys)
        starts = find_run_starts(self.keys[order])
        first_indices = np.minimum.reduceat(order, starts)
        group_ids = np.empty_like(order)
        group_ids[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(order))
        )
        merged = self.take(first_indices)
        duplicate_indices = np.delete(np.arange(len(order)), first_indices)
        (_, flags, tags), first_in_group = (
            self.take(duplicate_indices),
            first_indices[group_ids[duplicate_indices]],
        )
        flags |= VARIED * (tags != self.tags[first_in_group])
        flags |= (record_ids[duplicate_indices] != record_ids[first_in_group]) * (
            SHARED | HAS_EARLIER * (flags & SOUGHT)
        )
        np.bitwise_or.at(merged.flags, group_ids[duplicate_indices], flags)
        return merged, group_ids
