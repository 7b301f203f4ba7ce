"""Utilities for ragged arrays, represented as flat values plus row offsets."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each value, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each distinct value."""
    mask = np.zeros(values.shape, bool)
    mask.flat[np.unique(values, return_index=True)[1]] = True
    return mask


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    if len(nonempty_rows):
        sums[nonempty_rows] = np.add.reduceat(
            values[: offsets[-1]], offsets[nonempty_rows], dtype=sums.dtype
        )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary column holding each row's raw bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column. Null lists become empty rows."""
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def from_binary_array(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def prefix_scan[T](items: list[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute the inclusive prefix scan of `items` using a balanced tree. `combine` must be associative."""
    if len(items) < 2:
        return items
    scanned_pairs = prefix_scan(
        [combine(left, right) for left, right in zip(items[::2], items[1::2])], combine
    )
    scanned = list(items)
    scanned[1::2] = scanned_pairs
    scanned[2::2] = [
        combine(acc, item) for acc, item in zip(scanned_pairs, items[2::2])
    ]
    return scanned
