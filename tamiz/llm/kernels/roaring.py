"""Offset sets modeled on Roaring bitmaps (Chambi et al., 2016; Lemire et al., 2016) that support select queries.

Offsets with the same high bits share a container, which uses the most compact of three encodings. Character
boundaries form a single run in ASCII text and a bitmap in accented or Asian text; line starts form a short array.
"""

import bisect
import itertools

import numpy as np

CONTAINER_SPAN = 2**16
_BITMAP_BYTES = CONTAINER_SPAN // 8


class ArrayContainer:
    """Stores members as a sorted array of 16-bit integers."""

    def __init__(self, is_member: np.ndarray) -> None:
        self.values = is_member.nonzero()[0].astype(np.uint16)

    def __len__(self) -> int:
        return len(self.values)

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based rank."""
        return int(self.values[rank])


class BitmapContainer:
    """Stores one bit per offset in 64-bit words, with the cumulative member count at the end of each word."""

    def __init__(self, is_member: np.ndarray) -> None:
        packed = np.packbits(is_member, bitorder="little").tobytes()
        self.words = np.frombuffer(packed.ljust(_BITMAP_BYTES, b"\0"), "<u8")
        self.totals = np.bitwise_count(self.words).cumsum(dtype=np.int32)

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based rank."""
        index = int(self.totals.searchsorted(rank, "right"))
        word = int(self.words[index])
        for _ in range(rank - (int(self.totals[index]) - word.bit_count())):
            word &= word - 1
        return 64 * index + (word & -word).bit_length() - 1


class RunContainer:
    """Stores the last member of each consecutive run, with the cumulative member count at that point."""

    def __init__(self, run_edges: np.ndarray) -> None:
        self.lasts = (run_edges[1::2] - 1).astype(np.uint16)
        self.totals = (run_edges[1::2] - run_edges[::2]).cumsum(dtype=np.int32)

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based rank."""
        index = self.totals.searchsorted(rank, "right")
        return int(self.lasts[index]) - (int(self.totals[index]) - 1 - rank)


def _build_smallest_container(
    is_member: np.ndarray,
) -> ArrayContainer | BitmapContainer | RunContainer:
    padded = np.concatenate([[False], is_member, [False]])
    run_edges = (padded[1:] != padded[:-1]).nonzero()[0]
    n_members = np.count_nonzero(is_member)
    if 2 * min(n_members, len(run_edges)) > _BITMAP_BYTES:
        return BitmapContainer(is_member)
    return (
        RunContainer(run_edges)
        if len(run_edges) < n_members
        else ArrayContainer(is_member)
    )


class RoaringSet:
    """The set of offsets at which a boolean mask is true. Empty chunks have no container."""

    def __init__(self, is_member: np.ndarray) -> None:
        chunks = {
            base: is_member[base : base + CONTAINER_SPAN]
            for base in range(0, len(is_member), CONTAINER_SPAN)
        }
        self.bases = [base for base, chunk in chunks.items() if chunk.any()]
        self.containers = [
            _build_smallest_container(chunks[base]) for base in self.bases
        ]
        self.members_before = list(
            itertools.accumulate(map(len, self.containers), initial=0)
        )

    def __len__(self) -> int:
        return self.members_before[-1]

    def select(self, rank: int) -> int:
        """Return the offset with the given zero-based rank by finding its container and selecting within it."""
        if not 0 <= rank < len(self):
            raise IndexError(f"a set of {len(self)} offsets has no rank {rank}")
        index = bisect.bisect_right(self.members_before, rank) - 1
        return self.bases[index] + self.containers[index].select(
            rank - self.members_before[index]
        )
