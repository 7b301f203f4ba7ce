"""Conversion and encoding helpers for Arrow list arrays and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PADDING_ID = 0
UNKNOWN_ID = 1


def list_array_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def deduplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and the inverse indices that reconstruct the input."""
    row_bytes = matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse


def compact_word_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct word ids, and `ids` remapped to indices into them. The padding id is preserved."""
    is_used = np.zeros(ids.max(initial=PADDING_ID) + 1, bool)
    is_used[ids] = is_used[PADDING_ID] = True
    return np.flatnonzero(is_used), (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)


def tokens_to_ids(tokens: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Encode token lists as id lists. `vocabulary[0]` and out-of-vocabulary tokens map to `UNKNOWN_ID`."""
    ids = pc.index_in(tokens.flatten(), vocabulary).fill_null(0).to_numpy() + UNKNOWN_ID
    offsets = tokens.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], ids)


def pad_sequences(id_lists: pa.Array, max_length: int) -> np.ndarray:
    """Right-pad id lists into a matrix of width `max_length`. No list may be longer than that."""
    ids = np.full((len(id_lists), max_length), PADDING_ID, dtype=np.int32)
    ids[np.arange(max_length) < id_lists.value_lengths().to_numpy()[:, None]] = (
        id_lists.flatten().to_numpy()
    )
    return ids


def count_vectorize(token_lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Count each list's unigrams and bigrams as sorted `term_ids` and `counts`, dropping out-of-vocabulary terms."""
    tokens = token_lists.flatten()
    rows = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )
    bigrams = pc.binary_join_element_wise(
        tokens[:-1], tokens[1:], pa.scalar(" ", tokens.type)
    )
    is_same_row = rows[:-1] == rows[1:]
    unigram_ids, bigram_ids = (
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        for terms in (tokens, bigrams)
    )
    ids = np.append(unigram_ids, bigram_ids[is_same_row])
    rows = np.append(rows, rows[1:][is_same_row])
    width = len(vocabulary) + 1
    flat_indices, counts = np.unique((rows * width + ids)[ids >= 0], return_counts=True)
    offsets = np.searchsorted(
        flat_indices, np.arange(len(token_lists) + 1) * width
    ).astype(np.int32)
    columns = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (flat_indices % width, counts)
    ]
    return pa.StructArray.from_arrays(columns, ["term_ids", "counts"])
